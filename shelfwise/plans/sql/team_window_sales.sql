-- Windowed units per team and SKU.
WITH plan_date AS (SELECT max(sales_date) AS d FROM order_lines),
d AS ({{store_directory}}),
l AS (SELECT x.*, coalesce(d.bu_group, 'UNASSIGNED') AS team
      FROM (SELECT DISTINCT ON (line_id) * FROM order_lines) x LEFT JOIN d ON d.store_name = x.store_name, plan_date
      WHERE x.sku_no IS NOT NULL AND x.sales_date BETWEEN plan_date.d - 59 AND plan_date.d)
SELECT sku_no, team, sum(coalesce(sales_qty, 0))::BIGINT AS team_qty FROM l GROUP BY ALL
