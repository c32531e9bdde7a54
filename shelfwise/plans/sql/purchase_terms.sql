-- Supplier terms per SKU from all purchase history.
SELECT sku_no,
       max(supplier_name) AS supplier_name,
       max(nullif(supplier_moq, 0)) AS supplier_moq,
       max(nullif(production_cycle, 0)) AS production_cycle,
       max(expected_delivery_date) AS latest_expected_delivery_date,
       sum(coalesce(purchase_qty, 0))::BIGINT AS purchase_qty,
       sum(coalesce(purchase_amount, 0))::DECIMAL(28,2) AS purchase_amount
FROM purchase_lines WHERE sku_no IS NOT NULL GROUP BY sku_no
