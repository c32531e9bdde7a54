-- Warnings of past Mondays from the stock, sales and shipments known then, and whether the SKU ran out.
WITH recorded AS (
  SELECT sku_no, physical_warehouse_name AS w, stock_date, sum(saleable_qty) AS qty
  FROM (SELECT DISTINCT ON (history_id) * FROM stock_history)
  WHERE sku_no IS NOT NULL AND physical_warehouse_name IS NOT NULL AND saleable_qty IS NOT NULL GROUP BY ALL),
days AS (SELECT unnest(generate_series(min(stock_date), max(stock_date), INTERVAL 1 DAY))::DATE AS d, max(stock_date) AS latest FROM stock_history),
places AS (SELECT DISTINCT sku_no, w FROM recorded),
stock AS (
  SELECT g.sku_no, d, latest, sum(qty) AS qty
  FROM (SELECT p.sku_no, p.w, d, latest FROM places p CROSS JOIN days) g
  ASOF JOIN recorded r ON g.sku_no = r.sku_no AND g.w = r.w AND g.d >= r.stock_date GROUP BY ALL),
lines AS (SELECT DISTINCT ON (line_id) * FROM order_lines),
sold AS (
  SELECT sku_no, d, sum(coalesce(sales_qty, 0)) AS qty
  FROM lines JOIN (SELECT d FROM days WHERE isodow(d) = 1) ON sales_date BETWEEN d - 59 AND d AND created_at::DATE <= d GROUP BY ALL),
sent AS (
  SELECT sku_no, d, sum(coalesce(shipping_qty, 0)) AS qty
  FROM inbound_shipments JOIN (SELECT d FROM days WHERE isodow(d) = 1) ON shipping_date <= d AND (warehouse_date > d
    OR warehouse_date IS NULL AND lower(trim(shipping_status)) IN ('in_transit', 'customs_hold')) GROUP BY ALL),
policy AS (
  SELECT sku_no, coalesce(max(lead), 30) AS lead, coalesce(max(safety), 14) AS safety FROM (
    SELECT sku_no, nullif(production_cycle, 0) AS lead, NULL AS safety FROM purchase_lines
    UNION ALL SELECT sku_no, NULL, nullif(safe_stock_days, 0) FROM stock_levels UNION ALL SELECT sku_no, NULL, NULL FROM places)
  GROUP BY sku_no)
SELECT s.d AS as_of_date, s.sku_no, sold.qty::BIGINT AS sales_qty, s.qty::BIGINT AS saleable_qty, coalesce(sent.qty, 0)::BIGINT AS in_transit_qty,
  CASE WHEN s.qty <= 0 THEN 'stockout'
       WHEN (s.qty + coalesce(sent.qty, 0)) * 60 < lead * sold.qty THEN 'critical_before_lead_time'
       WHEN (s.qty + coalesce(sent.qty, 0)) * 60 < (lead + safety) * sold.qty THEN 'below_safety' ELSE 'none' END AS warning,
  EXISTS (SELECT 1 FROM stock x WHERE x.sku_no = s.sku_no AND x.qty <= 0 AND x.d > s.d AND x.d <= s.d + lead::INT) AS ran_out
FROM stock s JOIN sold ON sold.sku_no = s.sku_no AND sold.d = s.d JOIN policy p ON p.sku_no = s.sku_no
LEFT JOIN sent ON sent.sku_no = s.sku_no AND sent.d = s.d
WHERE isodow(s.d) = 1 AND sold.qty > 0 AND s.d + lead::INT <= latest
