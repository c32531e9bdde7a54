-- Counts after all loads.
WITH o AS ({{upload_outcomes}}), a AS (SELECT * FROM o WHERE reason IS NULL),
l AS ({{forecast_ledger}})
SELECT (SELECT arg_max(kept_rows, (uploaded_at, upload_id)) FROM a)::BIGINT AS last_inserted_rows,
       (SELECT coalesce(sum(row_count), 0) FROM l)::BIGINT AS detail_rows, (SELECT count(*) FROM l)::BIGINT AS batches
