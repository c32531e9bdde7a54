-- SKUs whose lookback demand comes mostly from one order.
WITH plan_date AS (SELECT max(sales_date) AS d FROM order_lines),
lines AS (SELECT DISTINCT ON (line_id) * FROM order_lines),
win AS (SELECT l.* FROM lines l, plan_date
        WHERE l.sales_date BETWEEN plan_date.d - 59 AND plan_date.d AND l.sku_no IS NOT NULL),
per_order AS (SELECT sku_no, platform_order_no, sum(coalesce(sales_qty, 0)) AS u FROM win GROUP BY ALL),
per AS (SELECT sku_no, sum(u)::BIGINT AS q, max(u)::BIGINT AS top FROM per_order GROUP BY sku_no)
SELECT sku_no, q AS sales_qty, top AS top_order_qty, top::DOUBLE / q AS top_share, top * 5 >= q * 4 AS one_off
FROM per WHERE q > 0
