-- Daily units, amount and lines per SKU and sale date, each line id once.
SELECT sku_no, sales_date, sum(coalesce(sales_qty, 0))::BIGINT AS sales_qty,
       sum(coalesce(sales_amount, 0))::DECIMAL(28,2) AS sales_amount, count(*)::BIGINT AS line_count
FROM (SELECT DISTINCT ON (line_id) * FROM order_lines) l
WHERE sku_no IS NOT NULL AND sales_date IS NOT NULL GROUP BY ALL
