-- Lookback demand per SKU over the 60 days ending on the latest sale date.
WITH plan_date AS (SELECT max(sales_date) AS d FROM order_lines),
lines AS (SELECT DISTINCT ON (line_id) * FROM order_lines)
SELECT sku_no,
       sum(coalesce(sales_qty, 0))::BIGINT AS sales_qty,
       sum(coalesce(sales_amount, 0))::DECIMAL(28,2) AS sales_amount,
       count(DISTINCT platform_order_no)::BIGINT AS order_count,
       min(sales_date) AS first_sales_date,
       max(sales_date) AS last_sales_date
FROM lines, plan_date
WHERE sku_no IS NOT NULL AND sales_date BETWEEN plan_date.d - 59 AND plan_date.d
GROUP BY sku_no
