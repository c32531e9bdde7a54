-- One row per line id with its ingestion status.
SELECT *, CASE WHEN sku_no IS NULL OR sales_date IS NULL OR sales_qty IS NULL
                    OR regexp_matches(sku_no, '^\s|\s$') OR regexp_matches(sku_no, '\p{Ll}')
               THEN 'quarantined' ELSE 'clean' END AS status
FROM (SELECT DISTINCT ON (line_id) * FROM order_lines) x
