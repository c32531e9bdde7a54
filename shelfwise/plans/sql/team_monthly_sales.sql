-- Demand by team, SKU and month.
WITH d AS ({{store_directory}}),
l AS (SELECT x.*, coalesce(d.bu_group, 'UNASSIGNED') AS team
      FROM (SELECT DISTINCT ON (line_id) * FROM order_lines) x LEFT JOIN d ON d.store_name = x.store_name
      WHERE x.sku_no IS NOT NULL AND x.sales_date IS NOT NULL)
SELECT team, sku_no, date_trunc('month', sales_date)::DATE AS month, sum(coalesce(sales_qty, 0))::BIGINT AS sales_qty,
       sum(coalesce(sales_amount, 0))::DECIMAL(28,2) AS sales_amount, count(DISTINCT platform_order_no)::BIGINT AS order_count
FROM l GROUP BY ALL
