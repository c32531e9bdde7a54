-- Sales and profit per order number, each side summed first.
WITH l AS (SELECT platform_order_no, count(*) AS line_count, sum(coalesce(sales_amount, 0)) AS sales_amount
           FROM (SELECT DISTINCT ON (line_id) * FROM order_lines) x GROUP BY 1),
p AS (SELECT platform_order_no, count(*) AS profit_rows, sum(coalesce(sales_income_gmv, 0)) AS gmv
      FROM (SELECT DISTINCT ON (profit_id) * FROM order_profit) y GROUP BY 1)
SELECT coalesce(l.platform_order_no, p.platform_order_no) AS platform_order_no,
       coalesce(l.line_count, 0)::BIGINT AS line_count, coalesce(l.sales_amount, 0)::DECIMAL(28,2) AS sales_amount,
       coalesce(p.profit_rows, 0)::BIGINT AS profit_rows, coalesce(p.gmv, 0)::DECIMAL(28,2) AS gmv,
       (coalesce(l.sales_amount, 0) - coalesce(p.gmv, 0))::DECIMAL(29,2) AS difference
FROM l FULL JOIN p ON p.platform_order_no = l.platform_order_no
