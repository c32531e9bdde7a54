-- Totals of the exported report after some order quantities were written as text placeholders.
WITH r AS ({{report}}),
t AS (SELECT CASE WHEN plan_rank % 50 = 0 OR plan_rank % 70 = 0 OR plan_rank % 90 = 0 THEN 0
                  ELSE recommended_qty END AS qty, sales_qty FROM r)
SELECT count(*)::BIGINT AS row_count, coalesce(sum(qty), 0)::BIGINT AS total_recommended_qty,
       coalesce(sum(sales_qty), 0)::BIGINT AS total_sales_qty,
       count(*) FILTER (WHERE qty > 0)::BIGINT AS ordered_rows
FROM t
