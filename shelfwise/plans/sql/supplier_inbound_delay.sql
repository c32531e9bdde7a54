-- Inbound delay per supplier through each SKU's master record.
WITH sup AS (SELECT sku_no, arg_max(supplier_name, sku_id) AS supplier_name FROM sku_master
             WHERE sku_no IS NOT NULL AND supplier_name IS NOT NULL GROUP BY sku_no),
s AS (SELECT i.*, lower(trim(i.shipping_status)) AS st, sup.supplier_name
      FROM inbound_shipments i LEFT JOIN sup ON sup.sku_no = i.sku_no)
SELECT supplier_name,
       count(*) FILTER (WHERE st = 'received' AND delay_days IS NOT NULL)::BIGINT AS received_lines,
       count(*) FILTER (WHERE st = 'received' AND delay_days > 0)::BIGINT AS late_lines,
       CASE WHEN count(*) FILTER (WHERE st = 'received' AND delay_days IS NOT NULL) > 0
            THEN (count(*) FILTER (WHERE st = 'received' AND delay_days > 0))::DOUBLE
                 / count(*) FILTER (WHERE st = 'received' AND delay_days IS NOT NULL) END AS late_share,
       avg(delay_days) FILTER (WHERE st = 'received') AS mean_delay,
       max(delay_days) FILTER (WHERE st = 'received') AS max_delay,
       count(DISTINCT sku_no)::BIGINT AS sku_count
FROM s GROUP BY supplier_name
