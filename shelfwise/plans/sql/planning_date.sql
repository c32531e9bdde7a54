-- Planning date and its 60-day lookback window.
WITH d AS (SELECT coalesce(max(sales_date), current_date) AS as_of_date FROM order_lines)
SELECT as_of_date, (as_of_date - 59)::DATE AS window_start, as_of_date AS window_end FROM d
