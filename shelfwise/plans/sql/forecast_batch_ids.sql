-- Batch id each upload would get.
SELECT upload_id, batch_id, requested_batch_id IS NULL AS generated
FROM ({{upload_outcomes}}) AS o JOIN forecast_uploads USING (upload_id)
