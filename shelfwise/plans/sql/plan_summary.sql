-- One-row summary of the default report run.
WITH r AS ({{report}})
SELECT (SELECT max(sales_date) FROM order_lines) AS as_of_date,
       count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE recommended_qty > 0)::BIGINT AS ordered_rows,
       coalesce(sum(recommended_qty), 0)::BIGINT AS total_recommended_qty,
       coalesce(sum(sales_qty), 0)::BIGINT AS total_sales_qty,
       60 AS lookback_days, 30 AS lead_time_days, 45 AS target_days, 14 AS safety_days, 30 AS top
FROM r
