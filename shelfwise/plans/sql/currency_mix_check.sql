-- Windowed sales per SKU and currency for SKUs selling in several currencies.
WITH plan_date AS (SELECT max(sales_date) AS d FROM order_lines),
w AS (SELECT l.* FROM (SELECT DISTINCT ON (line_id) * FROM order_lines) l, plan_date
      WHERE l.sales_date BETWEEN plan_date.d - 59 AND plan_date.d AND l.sku_no IS NOT NULL AND l.currency IS NOT NULL),
per AS (SELECT sku_no, currency, sum(coalesce(sales_qty, 0))::BIGINT AS sales_qty,
               sum(coalesce(sales_amount, 0))::DECIMAL(28,2) AS sales_amount, count(*)::BIGINT AS line_count
        FROM w GROUP BY ALL)
SELECT * FROM per WHERE sku_no IN (SELECT sku_no FROM per GROUP BY sku_no HAVING count(*) >= 2)
