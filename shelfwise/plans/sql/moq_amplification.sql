-- SKUs whose order is inflated by the supplier MOQ.
SELECT DISTINCT sku_no, raw_replenishment_qty, supplier_moq, recommended_qty,
       recommended_qty - raw_replenishment_qty AS excess_qty,
       recommended_qty - raw_replenishment_qty > raw_replenishment_qty AS amplified
FROM ({{replenishment_plan}}) AS p
WHERE raw_replenishment_qty > 0 AND supplier_moq > 0
