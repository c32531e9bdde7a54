-- Trimmed headers and kept / blank row counts per upload.
WITH k AS (SELECT upload_id, count(*) FILTER (WHERE list_bool_or(list_transform(cells, lambda c: c IS NOT NULL))) AS kept,
                  count(*) FILTER (WHERE NOT coalesce(list_bool_or(list_transform(cells, lambda c: c IS NOT NULL)), false)) AS blank
           FROM forecast_rows GROUP BY upload_id)
SELECT u.upload_id, list_transform(u.headers, lambda h: trim(h)) AS headers, coalesce(k.kept, 0)::BIGINT AS kept_rows,
       coalesce(k.blank, 0)::BIGINT AS blank_rows
FROM forecast_uploads u LEFT JOIN k ON k.upload_id = u.upload_id
