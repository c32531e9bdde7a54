-- SKUs on two or more master rows.
SELECT sku_no, count(*)::BIGINT AS master_rows, count(*) FILTER (WHERE delete_flag = 1)::BIGINT AS deleted_rows,
       count(DISTINCT sku_name)::BIGINT AS distinct_names, count(DISTINCT supplier_name)::BIGINT AS distinct_suppliers
FROM sku_master WHERE sku_no IS NOT NULL GROUP BY sku_no HAVING count(*) >= 2
