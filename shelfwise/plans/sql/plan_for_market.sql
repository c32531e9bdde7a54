-- Plan with demand and profit narrowed to marketplace Marketa and country US.
WITH p AS ({{replenishment_plan:sales_filter=l.marketplace = 'Marketa' AND l.country = 'US'}}),
plan_date AS (SELECT max(sales_date) AS d FROM order_lines),
win AS (SELECT l.* FROM (SELECT DISTINCT ON (line_id) * FROM order_lines) l, plan_date
        WHERE l.sales_date BETWEEN plan_date.d - 59 AND plan_date.d),
pr AS (SELECT DISTINCT ON (profit_id) * FROM order_profit WHERE marketplace = 'Marketa' AND country = 'US'),
n AS (SELECT pr.sku_no, sum(coalesce(pr.net_sales_amount, 0)) AS net FROM pr JOIN win w
        ON w.platform_order_no = pr.platform_order_no AND w.sku_no = pr.sku_no GROUP BY pr.sku_no)
SELECT p.*, coalesce(n.net, 0)::DECIMAL(28,2) AS net_sales_amount FROM p LEFT JOIN n ON n.sku_no = p.sku_no
