-- Margin per SKU and month; a profit row is dated by the earliest line of its order and SKU.
WITH dated AS (SELECT platform_order_no, sku_no, min(sales_date) AS day FROM order_lines GROUP BY ALL),
monthly AS (
  SELECT p.sku_no, date_trunc('month', day)::DATE AS month, count(DISTINCT p.platform_order_no) AS orders,
    sum(coalesce(net_sales_amount, 0)) AS net, sum(coalesce(gross_profit_amount, 0)) AS gross, sum(coalesce(marketplace_profit, 0)) AS profit
  FROM (SELECT DISTINCT ON (profit_id) * FROM order_profit) p JOIN dated d ON d.platform_order_no = p.platform_order_no AND d.sku_no = p.sku_no
  WHERE day IS NOT NULL GROUP BY ALL),
margins AS (SELECT *, CASE WHEN net > 0 THEN profit::DOUBLE / net::DOUBLE END AS margin FROM monthly)
SELECT m.sku_no, m.month, m.orders, m.net AS net_sales_amount, m.gross AS gross_profit_amount, m.profit AS marketplace_profit,
  m.margin, m.margin - b.margin AS margin_change
FROM margins m LEFT JOIN margins b ON b.sku_no = m.sku_no AND b.month = m.month - INTERVAL 1 MONTH
