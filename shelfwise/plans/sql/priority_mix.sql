-- Report rows per priority label.
SELECT coalesce(nullif(trim(priority), ''), 'unknown') AS priority, count(*)::BIGINT AS row_count
FROM ({{report}}) AS r GROUP BY 1
