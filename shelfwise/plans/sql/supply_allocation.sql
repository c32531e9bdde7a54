-- Each supplier's free units given to its orders in order of urgency, margin and promotions.
WITH p AS (SELECT DISTINCT sku_no, recommended_qty, supplier_moq, priority, promo_planned_qty, as_of_date
           FROM ({{replenishment_plan}}) AS x WHERE recommended_qty > 0),
m AS (SELECT sku_no, max(supplier_name) AS s FROM sku_master GROUP BY sku_no),
b AS (SELECT sku_no, max(supplier_name) AS s FROM purchase_lines GROUP BY sku_no),
f AS ({{profit_context}}),
c AS (SELECT supplier_name, sum(greatest(coalesce(available_qty, 0), 0))::BIGINT AS capacity
      FROM supplier_slots, (SELECT max(sales_date) AS d FROM order_lines)
      WHERE slot_date BETWEEN d + 1 AND d + 89 GROUP BY supplier_name),
o AS (SELECT p.*, coalesce(m.s, b.s) AS supplier_name, f.avg_gross_profit_rate AS rate
      FROM p LEFT JOIN m USING (sku_no) LEFT JOIN b USING (sku_no) LEFT JOIN f USING (sku_no)),
r AS (SELECT o.*, c.capacity, row_number() OVER w AS fill_order, sum(recommended_qty) OVER w AS upto
      FROM o LEFT JOIN c ON c.supplier_name = o.supplier_name
      WINDOW w AS (PARTITION BY o.supplier_name
                   ORDER BY list_position(['stockout', 'critical_before_lead_time', 'below_safety', 'replenish',
                                           'overstock_aging', 'no_recent_sales', 'no_signal', 'healthy'], priority),
                            rate DESC NULLS LAST, promo_planned_qty DESC, sku_no)),
l AS (SELECT *, capacity - upto + recommended_qty AS room FROM r)
SELECT sku_no, supplier_name, capacity, fill_order, recommended_qty,
       (CASE WHEN capacity IS NULL OR upto <= capacity THEN recommended_qty WHEN room <= 0 THEN 0
             WHEN supplier_moq > 0 THEN room - room % supplier_moq ELSE room END)::BIGINT AS allocated_qty
FROM l
