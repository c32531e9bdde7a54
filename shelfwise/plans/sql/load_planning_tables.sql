-- Rows read per planning source; typed sources reject nothing.
SELECT 'shops' AS table_name, count(*)::BIGINT AS row_count, 0::BIGINT AS rejected_rows FROM shops
UNION ALL SELECT 'sku_master', count(*), 0 FROM sku_master
UNION ALL SELECT 'order_lines', count(*), 0 FROM order_lines
UNION ALL SELECT 'order_profit', count(*), 0 FROM order_profit
UNION ALL SELECT 'stock_levels', count(*), 0 FROM stock_levels
UNION ALL SELECT 'aging_snapshots', count(*), 0 FROM aging_snapshots
UNION ALL SELECT 'inbound_shipments', count(*), 0 FROM inbound_shipments
UNION ALL SELECT 'purchase_lines', count(*), 0 FROM purchase_lines
UNION ALL SELECT 'promotion_plans', count(*), 0 FROM promotion_plans
UNION ALL SELECT 'marketplace_listings', count(*), 0 FROM marketplace_listings
