-- One action per SKU.
WITH p AS (SELECT DISTINCT sku_no, sales_qty, priority, recommended_qty FROM ({{replenishment_plan}}) AS x),
st AS (SELECT DISTINCT sku_no FROM stock_levels WHERE sku_no IS NOT NULL)
SELECT p.sku_no, p.priority, p.recommended_qty,
       CASE WHEN p.sales_qty <= 0 OR st.sku_no IS NULL THEN 'investigate'
            WHEN p.priority = 'overstock_aging' THEN 'pause'
            WHEN p.recommended_qty > 0 THEN 'order' ELSE 'watch' END AS action
FROM p LEFT JOIN st ON st.sku_no = p.sku_no
