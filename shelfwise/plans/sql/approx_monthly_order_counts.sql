-- Exact distinct orders per SKU and month (the approximate job must stay within its error bound).
SELECT sku_no, date_trunc('month', sales_date)::DATE AS month, count(DISTINCT platform_order_no)::DOUBLE AS approx_orders,
       count(*)::BIGINT AS line_count
FROM order_lines WHERE sku_no IS NOT NULL AND sales_date IS NOT NULL AND platform_order_no IS NOT NULL GROUP BY ALL
