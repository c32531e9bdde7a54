-- Sales during finished promotions against the 28 days before.
WITH plan_date AS (SELECT max(sales_date) AS d FROM order_lines),
l AS (SELECT sku_no, sales_date, coalesce(sales_qty, 0) AS q FROM (SELECT DISTINCT ON (line_id) * FROM order_lines) x
      WHERE sku_no IS NOT NULL AND sales_date IS NOT NULL),
p AS (SELECT p.* FROM promotion_plans p, plan_date WHERE promotion_start_date IS NOT NULL AND promotion_end_date IS NOT NULL
        AND promotion_start_date <= promotion_end_date AND promotion_end_date <= plan_date.d),
s AS (SELECT p.promo_id, p.sku_no, (p.promotion_end_date - p.promotion_start_date + 1)::INT AS days, p.plan_discount_count,
             coalesce(sum(l.q) FILTER (WHERE l.sales_date BETWEEN p.promotion_start_date AND p.promotion_end_date), 0) AS pu,
             coalesce(sum(l.q) FILTER (WHERE l.sales_date BETWEEN p.promotion_start_date - 28 AND p.promotion_start_date - 1), 0) AS b
      FROM p LEFT JOIN l ON l.sku_no = p.sku_no GROUP BY ALL)
SELECT promo_id, sku_no, days, pu::BIGINT AS promo_units, b::DOUBLE * days / 28 AS baseline_units,
       pu - b::DOUBLE * days / 28 AS lift_units, CASE WHEN b <> 0 THEN pu / (b::DOUBLE * days / 28) END AS lift_ratio,
       plan_discount_count AS planned_units
FROM s
