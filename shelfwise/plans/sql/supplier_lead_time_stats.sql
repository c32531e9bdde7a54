-- Delivery slip against expected dates per supplier.
WITH s AS (SELECT supplier_name, (actual_delivery_date - expected_delivery_date) AS slip FROM purchase_lines
           WHERE supplier_name IS NOT NULL AND actual_delivery_date IS NOT NULL AND expected_delivery_date IS NOT NULL)
SELECT supplier_name, count(*)::BIGINT AS lines, avg(slip) AS mean_slip, stddev_samp(slip) AS stddev_slip,
       max(slip)::INT AS max_slip, (count(*) FILTER (WHERE slip <= 0))::DOUBLE / count(*) AS on_time_share
FROM s GROUP BY supplier_name
