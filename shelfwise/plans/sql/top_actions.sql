-- The first 30 report rows with an order, names cut for a meeting.
SELECT plan_rank, sku_no, substring(m_name, 1, 48) AS sku_name, substring(supplier_name, 1, 32) AS supplier_name, priority,
       recommended_qty, sales_qty, stock_position_qty, coverage_days
FROM ({{report_wide}}) r WHERE recommended_qty > 0 ORDER BY plan_rank LIMIT 30
