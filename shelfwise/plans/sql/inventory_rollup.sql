-- Current stock per SKU across warehouses.
SELECT sku_no,
       sum(coalesce(inventory_qty, 0))::BIGINT AS inventory_qty,
       sum(coalesce(saleable_qty, 0))::BIGINT AS saleable_qty,
       sum(coalesce(unsellable_qty, 0))::BIGINT AS unsellable_qty,
       sum(coalesce(in_transit_qty, 0))::BIGINT AS in_transit_qty,
       sum(coalesce(po_qty, 0))::BIGINT AS po_qty,
       sum(coalesce(inventory_amount, 0))::DECIMAL(28,2) AS inventory_amount,
       max(nullif(target_stock_days, 0)) AS target_stock_days,
       max(nullif(safe_stock_days, 0)) AS safe_stock_days,
       max(nullif(max_stock_days, 0)) AS max_stock_days,
       count(DISTINCT physical_warehouse_name)::BIGINT AS warehouse_count,
       string_agg(DISTINCT physical_warehouse_name, '; ' ORDER BY physical_warehouse_name) AS warehouses
FROM stock_levels WHERE sku_no IS NOT NULL GROUP BY sku_no
