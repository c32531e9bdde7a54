-- Promotions overlapping the 89-day planning horizon, per SKU.
WITH plan_date AS (SELECT max(sales_date) AS d FROM order_lines)
SELECT sku_no,
       sum(coalesce(plan_discount_count, 0))::BIGINT AS promo_planned_qty,
       sum(coalesce(plan_discount_amount, 0))::DECIMAL(28,2) AS promo_discount_amount,
       sum(coalesce(estimated_increment, 0))::DECIMAL(28,2) AS promo_estimated_increment,
       min(promotion_start_date) AS next_promotion_start_date,
       max(promotion_end_date) AS next_promotion_end_date
FROM promotion_plans, plan_date
WHERE sku_no IS NOT NULL AND promotion_start_date <= plan_date.d + 89
  AND promotion_end_date >= plan_date.d
GROUP BY sku_no
