-- Cells of the newest stored batch (load time, then batch id).
WITH c AS ({{stored_cells}}), l AS ({{forecast_ledger}}),
n AS (SELECT batch_id FROM l ORDER BY loaded_at DESC, batch_id DESC LIMIT 1)
SELECT c.* FROM c WHERE c.batch_id = (SELECT batch_id FROM n)
