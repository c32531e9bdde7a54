-- Profit per SKU dated through windowed order lines; a profit row counts once per line.
WITH plan_date AS (SELECT max(sales_date) AS d FROM order_lines),
lines AS (SELECT DISTINCT ON (line_id) * FROM order_lines),
win AS (SELECT l.* FROM lines l, plan_date WHERE l.sales_date BETWEEN plan_date.d - 59 AND plan_date.d),
pr AS (SELECT DISTINCT ON (profit_id) * FROM order_profit),
pairs AS (
  SELECT p.* FROM pr p JOIN win w
    ON w.platform_order_no = p.platform_order_no AND w.sku_no = p.sku_no)
SELECT sku_no,
       sum(coalesce(net_sales_amount, 0))::DECIMAL(28,2) AS net_sales_amount,
       sum(coalesce(gross_profit_amount, 0))::DECIMAL(28,2) AS gross_profit_amount,
       sum(coalesce(marketplace_profit, 0))::DECIMAL(28,2) AS marketplace_profit,
       avg(nullif(gross_profit_rate, 0))::DOUBLE AS avg_gross_profit_rate,
       avg(nullif(marketplace_profit_rate, 0))::DOUBLE AS avg_marketplace_profit_rate
FROM pairs GROUP BY sku_no
