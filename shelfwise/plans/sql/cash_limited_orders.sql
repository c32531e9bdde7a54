-- Report rows in rank order while their cumulative purchase cost fits a quarter of the total.
WITH r AS (SELECT plan_rank, sku_no, recommended_qty, (recommended_qty * m_price)::DECIMAL(38,2) AS cost
           FROM ({{report_wide}}) x WHERE recommended_qty > 0 AND m_price IS NOT NULL),
c AS (SELECT *, sum(cost) OVER (ORDER BY plan_rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             (SELECT sum(cost) FROM r) * 0.25 AS budget FROM r),
stop AS (SELECT min(plan_rank) AS k FROM c WHERE cum > budget)
SELECT plan_rank, sku_no, recommended_qty, cost, cum::DECIMAL(38,2) AS cumulative_cost
FROM c WHERE plan_rank < coalesce((SELECT k FROM stop), 9223372036854775807)
