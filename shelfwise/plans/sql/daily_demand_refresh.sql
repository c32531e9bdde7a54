WITH lines AS (SELECT DISTINCT line_id, sku_no, sales_date, coalesce(sales_qty, 0) AS qty, date_trunc('month', created_at)::date AS run_month
               FROM order_lines WHERE sku_no IS NOT NULL AND sales_date IS NOT NULL),
runs AS (SELECT run_month, sales_date, count(*) AS new_lines, count(DISTINCT sku_no) AS skus, sum(qty)::bigint AS units
         FROM lines GROUP BY run_month, sales_date)
SELECT run_month, sales_date, new_lines, skus,
       (sum(units) OVER upto - units)::bigint AS units_before, (sum(units) OVER upto)::bigint AS units_after
FROM runs WINDOW upto AS (PARTITION BY sales_date ORDER BY run_month)
