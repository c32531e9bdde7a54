-- Purchase pipeline by supplier and normalized status.
SELECT supplier_name, lower(trim(po_status)) AS po_status, count(*)::BIGINT AS line_count,
       sum(coalesce(purchase_qty, 0))::BIGINT AS purchase_qty,
       count(*) FILTER (WHERE actual_delivery_date IS NULL)::BIGINT AS open_lines,
       coalesce(sum(coalesce(purchase_qty, 0)) FILTER (WHERE actual_delivery_date IS NULL), 0)::BIGINT AS open_qty,
       avg(nullif(production_cycle, 0)) AS avg_production_cycle,
       max(supplier_moq) AS max_supplier_moq
FROM purchase_lines GROUP BY 1, 2
