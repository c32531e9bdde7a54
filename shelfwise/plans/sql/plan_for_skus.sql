-- Plan rows of the listed SKUs: the hot SKU and master SKUs with an odd id.
SELECT * FROM ({{replenishment_plan}}) AS p
WHERE sku_no IN (SELECT 'HM00000001-GY' UNION SELECT sku_no FROM sku_master WHERE sku_id % 2 = 1)
