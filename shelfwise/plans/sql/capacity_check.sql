-- Orders against the largest known production capacity.
WITH p AS (SELECT DISTINCT sku_no, recommended_qty FROM ({{replenishment_plan}}) AS x WHERE recommended_qty > 0),
cap AS (SELECT sku_no, max(nullif(production_capacity, 0)) AS capacity FROM purchase_lines GROUP BY sku_no)
SELECT p.sku_no, p.recommended_qty, cap.capacity,
       (CASE WHEN cap.capacity IS NOT NULL THEN greatest(0, p.recommended_qty - cap.capacity) END)::BIGINT AS shortfall_qty,
       coalesce(greatest(0, p.recommended_qty - cap.capacity) > 0, false) AS over_capacity
FROM p LEFT JOIN cap ON cap.sku_no = p.sku_no
