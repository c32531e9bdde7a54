-- Every stored non-null cell: the last accepted load of each batch, rows with a value.
WITH o AS ({{upload_outcomes}}), a AS (SELECT * FROM o WHERE reason IS NULL),
f AS (SELECT batch_id, arg_max(upload_id, (uploaded_at, upload_id)) AS upload_id FROM a GROUP BY batch_id),
fa AS (SELECT a.* FROM a JOIN f ON f.batch_id = a.batch_id AND f.upload_id = a.upload_id),
c AS (SELECT fa.batch_id, fa.uploaded_at::TIMESTAMP AS loaded_at, fa.forecast_type, fa.source_file, fa.source_sheet,
             r.row_no, fa.th[t.i] AS column_name, r.cells[t.i] AS value
      FROM fa JOIN forecast_rows r ON r.upload_id = fa.upload_id, range(1, len(fa.th) + 1) t(i))
SELECT * FROM c WHERE value IS NOT NULL
