-- This plan against the plan dated seven days earlier, per SKU.
WITH now_p AS (SELECT sku_no, max(recommended_qty) AS r, max(priority) AS pr FROM ({{replenishment_plan}}) a GROUP BY sku_no),
before_p AS (SELECT sku_no, max(recommended_qty) AS r, max(priority) AS pr
             FROM ({{replenishment_plan:as_of=max(sales_date) - 7}}) b GROUP BY sku_no)
SELECT coalesce(n.sku_no, b.sku_no) AS sku_no, n.r AS recommended_now, b.r AS recommended_before, n.r - b.r AS change,
       n.pr AS priority_now, b.pr AS priority_before
FROM now_p n FULL JOIN before_p b ON b.sku_no = n.sku_no
