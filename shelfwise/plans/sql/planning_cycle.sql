-- The archived six-month team order plan read back.
SELECT team, sku_no, month, order_qty FROM ({{monthly_order_plan}}) AS p
