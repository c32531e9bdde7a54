-- Received units per SKU and arrival date.
SELECT sku_no, warehouse_date, sum(coalesce(shipping_qty, 0))::BIGINT AS received_qty, count(*)::BIGINT AS lines,
       avg(delay_days) AS mean_delay
FROM inbound_shipments WHERE lower(trim(shipping_status)) = 'received' AND warehouse_date IS NOT NULL GROUP BY ALL
