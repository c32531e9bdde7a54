-- The first 100 ranked report rows.
SELECT plan_rank, sku_no, priority, recommended_qty, sales_qty FROM ({{report}}) AS r WHERE plan_rank <= 100
