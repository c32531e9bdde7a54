-- Brute force: the market-narrowed plan run for every (marketplace, country) pair.
WITH plan_date AS (SELECT max(sales_date) AS d FROM order_lines),
pairs AS (SELECT DISTINCT marketplace, country FROM order_lines WHERE marketplace IS NOT NULL AND country IS NOT NULL),
lines AS (SELECT DISTINCT ON (line_id) * FROM order_lines),
pq AS (SELECT l.marketplace, l.country, l.sku_no, sum(coalesce(sales_qty, 0))::BIGINT AS q FROM lines l, plan_date
       WHERE l.sales_date BETWEEN plan_date.d - 59 AND plan_date.d AND l.sku_no IS NOT NULL GROUP BY ALL),
zero AS (SELECT * FROM ({{replenishment_plan:sales_filter=FALSE}}) z),
rows AS (
  SELECT pr.marketplace, pr.country, z.*, coalesce(pq.q, 0) AS q
  FROM pairs pr CROSS JOIN zero z
  LEFT JOIN pq ON pq.marketplace = pr.marketplace AND pq.country = pr.country AND pq.sku_no = z.sku_no),
calc AS (
  SELECT *, CASE WHEN q * (lead_time_days + target_days + safety_days) + (promo_planned_qty - stock_position_qty) * 60 > 0
                 THEN (q * (lead_time_days + target_days + safety_days) + (promo_planned_qty - stock_position_qty) * 60 + 59) // 60
                 ELSE 0 END AS raw FROM rows),
fin AS (SELECT *, CASE WHEN raw <= 0 THEN 0 WHEN supplier_moq > 0 THEN ((raw + supplier_moq - 1) // supplier_moq) * supplier_moq
                       ELSE raw END AS rec FROM calc)
SELECT marketplace, country, count(*) FILTER (WHERE q > 0)::BIGINT AS sku_with_sales,
       count(*) FILTER (WHERE rec > 0)::BIGINT AS ordered_rows, sum(rec)::BIGINT AS total_recommended_qty,
       sum(q)::BIGINT AS total_sales_qty
FROM fin GROUP BY marketplace, country
