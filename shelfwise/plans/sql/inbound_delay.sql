-- Inbound risk per SKU.
WITH plan_date AS (SELECT max(sales_date) AS d FROM order_lines),
e AS ({{eta_validation}}),
s AS (SELECT i.*, lower(trim(i.shipping_status)) AS st, e.eta FROM inbound_shipments i JOIN e USING (shipment_id))
SELECT sku_no, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE st = 'received' AND delay_days IS NOT NULL)::BIGINT AS received_lines,
       count(*) FILTER (WHERE st = 'received' AND delay_days > 0)::BIGINT AS late_lines,
       CASE WHEN count(*) FILTER (WHERE st = 'received' AND delay_days IS NOT NULL) > 0
            THEN (count(*) FILTER (WHERE st = 'received' AND delay_days > 0))::DOUBLE
                 / count(*) FILTER (WHERE st = 'received' AND delay_days IS NOT NULL) END AS late_share,
       avg(delay_days) FILTER (WHERE st = 'received') AS mean_delay,
       max(delay_days) FILTER (WHERE st = 'received') AS max_delay,
       coalesce(sum(coalesce(shipping_qty, 0)) FILTER (WHERE st IN ('in_transit', 'customs_hold')
                AND eta < (SELECT d FROM plan_date)), 0)::BIGINT AS overdue_open_qty
FROM s WHERE sku_no IS NOT NULL GROUP BY sku_no
