-- Newest date of each dated source and its age at the planning date.
WITH plan_date AS (SELECT max(sales_date) AS d FROM order_lines),
n AS (
  SELECT 'order_lines' AS table_name, 'sales_date' AS date_column, max(sales_date) AS newest_date FROM order_lines
  UNION ALL SELECT 'order_profit', 'created_at', max(created_at::DATE) FROM order_profit
  UNION ALL SELECT 'stock_levels', 'updated_at', max(updated_at::DATE) FROM stock_levels
  UNION ALL SELECT 'aging_snapshots', 'snapshot_date', max(snapshot_date) FROM aging_snapshots
  UNION ALL SELECT 'inbound_shipments', 'shipping_date', max(shipping_date) FROM inbound_shipments
  UNION ALL SELECT 'purchase_lines', 'expected_delivery_date', max(expected_delivery_date) FROM purchase_lines
  UNION ALL SELECT 'promotion_plans', 'promotion_start_date', max(promotion_start_date) FROM promotion_plans)
SELECT table_name, date_column, newest_date, (plan_date.d - newest_date)::INT AS age_days FROM n, plan_date
