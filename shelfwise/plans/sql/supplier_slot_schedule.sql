WITH master AS (SELECT sku_no, max(supplier_name) AS s FROM sku_master GROUP BY sku_no),
bought AS (SELECT sku_no, max(supplier_name) AS s FROM purchase_lines GROUP BY sku_no),
orders AS (SELECT m.*, coalesce(master.s, bought.s) AS supplier_name FROM ({{monthly_replenishment}}) AS m
           LEFT JOIN master USING (sku_no) LEFT JOIN bought USING (sku_no) WHERE order_qty > 0),
a AS (SELECT *, sum(order_qty) OVER (PARTITION BY supplier_name ORDER BY order_by_date, sku_no, month) AS upto FROM orders),
free AS (SELECT * FROM supplier_slots WHERE available_qty > 0 AND supplier_name IS NOT NULL
         AND slot_date > (SELECT max(sales_date) FROM order_lines)),
b AS (SELECT *, sum(available_qty) OVER (PARTITION BY supplier_name ORDER BY slot_date, slot_id) AS upto FROM free),
met AS (SELECT sku_no, month, slot_id, a.supplier_name, slot_date,
               least(a.upto, b.upto) - greatest(a.upto - order_qty, b.upto - available_qty) AS qty, slot_date - order_by_date AS days_late
        FROM a JOIN b ON a.supplier_name = b.supplier_name AND a.upto - order_qty < b.upto AND b.upto - available_qty < a.upto),
made AS (SELECT sku_no, month, sum(qty) AS made FROM met GROUP BY sku_no, month)
SELECT sku_no, month, slot_id, supplier_name, slot_date, qty::bigint AS qty, days_late::int AS days_late FROM met
UNION ALL SELECT sku_no, month, NULL, supplier_name, NULL, (order_qty - coalesce(made, 0))::bigint, NULL
FROM orders LEFT JOIN made USING (sku_no, month) WHERE order_qty > coalesce(made, 0)
