-- Promotion validity and planned units against run-rate demand.
WITH plan_date AS (SELECT max(sales_date) AS d FROM order_lines),
lines AS (SELECT DISTINCT ON (line_id) * FROM order_lines),
q AS (SELECT sku_no, sum(coalesce(sales_qty, 0)) AS q FROM lines, plan_date
      WHERE sku_no IS NOT NULL AND sales_date BETWEEN plan_date.d - 59 AND plan_date.d GROUP BY sku_no),
c AS (
  SELECT p.promo_id, p.sku_no, p.plan_discount_count AS units, q.q,
         (p.promotion_start_date IS NULL OR p.promotion_end_date IS NULL) AS missing_dates,
         coalesce(p.promotion_end_date < p.promotion_start_date, false) AS reversed,
         (p.plan_discount_count IS NULL OR p.plan_discount_count <= 0) AS bad_units,
         CASE WHEN p.promotion_end_date >= p.promotion_start_date
              THEN (p.promotion_end_date - p.promotion_start_date + 1)::INT END AS days
  FROM promotion_plans p LEFT JOIN q ON q.sku_no = p.sku_no)
SELECT promo_id, sku_no, missing_dates, reversed, bad_units, days,
       CASE WHEN q > 0 AND days IS NOT NULL AND units IS NOT NULL
            THEN (units * 60)::DOUBLE / (q * days)::DOUBLE END AS run_rate_ratio
FROM c
