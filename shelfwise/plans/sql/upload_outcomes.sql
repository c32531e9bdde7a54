-- Accept or reject each upload; later valid uploads of a stored batch need replace_existing.
WITH u AS (
  SELECT *, list_transform(headers, lambda h: trim(h)) AS th,
         coalesce(requested_batch_id,
                  coalesce(nullif(regexp_replace(regexp_replace(regexp_replace(forecast_type, '[\s\p{Z}]+', '_', 'g'),
                                                                '[^\p{L}\p{N}_-]+', '_', 'g'), '^_+|_+$', '', 'g'), ''),
                           'forecast') || '_' || strftime(uploaded_at, '%Y%m%d_%H%M%S')) AS batch_id
  FROM forecast_uploads),
k AS (SELECT upload_id, count(*) FILTER (WHERE list_bool_or(list_transform(cells, lambda c: c IS NOT NULL))) AS kept
      FROM forecast_rows GROUP BY upload_id),
v AS (
  SELECT u.*, coalesce(k.kept, 0) AS kept_rows,
         CASE WHEN coalesce(k.kept, 0) = 0 THEN 'no_rows'
              WHEN len(list_intersect(th, ['预测批次ID', '入库时间', '预测类型', '来源文件', '来源工作表'])) > 0 THEN 'reserved_header'
              WHEN len(list_distinct(list_transform(th, lambda h: lower(h)))) < len(th) THEN 'duplicate_header' END AS invalid
  FROM u LEFT JOIN k ON k.upload_id = u.upload_id),
s AS (SELECT *, row_number() OVER (PARTITION BY batch_id, invalid IS NULL ORDER BY uploaded_at, upload_id) AS nth FROM v)
SELECT upload_id, batch_id, uploaded_at, upload_id AS seq, forecast_type, source_file, source_sheet, th, kept_rows,
       coalesce(invalid, CASE WHEN nth > 1 AND NOT replace_existing THEN 'batch_exists' END) AS reason
FROM s
