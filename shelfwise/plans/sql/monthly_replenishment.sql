-- Six-month order quantities per SKU with cumulative netting and MOQ carry-forward.
WITH plan_date AS (SELECT max(sales_date) AS d FROM order_lines),
p AS (SELECT DISTINCT sku_no, sales_qty AS q, stock_position_qty AS pos, safety_days AS saf, lead_time_days AS lead,
             supplier_moq AS moq FROM ({{replenishment_plan}}) AS x),
m AS (SELECT (date_trunc('month', d) + to_months(i))::DATE AS month FROM plan_date, range(1, 7) r(i)),
pm AS (SELECT pr.sku_no, m.month, sum(coalesce(plan_discount_count, 0)) AS promo
       FROM promotion_plans pr, m, plan_date
       WHERE pr.sku_no IS NOT NULL AND promotion_start_date IS NOT NULL AND promotion_end_date >= plan_date.d
         AND promotion_start_date <= last_day(m.month) GROUP BY ALL),
n AS (SELECT p.*, m.month, coalesce(pm.promo, 0) AS promo,
             (last_day(m.month) - (SELECT d FROM plan_date)) + p.saf AS h
      FROM p, m LEFT JOIN pm ON pm.sku_no = p.sku_no AND pm.month = m.month),
c AS (SELECT *, CASE WHEN q * h + (promo - pos) * 60 > 0 THEN (q * h + (promo - pos) * 60 + 59) // 60 ELSE 0 END AS need FROM n),
r AS (SELECT *, max(need) OVER (PARTITION BY sku_no ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum FROM c),
x AS (SELECT *, CASE WHEN cum <= 0 THEN 0 WHEN moq > 0 THEN ((cum + moq - 1) // moq) * moq ELSE cum END AS rounded FROM r)
SELECT sku_no, month, cum::BIGINT AS cum_need,
       (rounded - coalesce(lag(rounded) OVER (PARTITION BY sku_no ORDER BY month), 0))::BIGINT AS order_qty,
       (month - lead)::DATE AS order_by_date, (month - lead) < (SELECT d FROM plan_date) AS overdue
FROM x
