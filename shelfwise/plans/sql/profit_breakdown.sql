-- Profit totals by SKU, marketplace and country.
WITH p AS (SELECT DISTINCT ON (profit_id) * FROM order_profit)
SELECT sku_no, marketplace, country, count(*)::BIGINT AS row_count,
       sum(coalesce(sales_income_gmv, 0))::DECIMAL(28,2) AS sales_income_gmv,
       sum(coalesce(net_sales_amount, 0))::DECIMAL(28,2) AS net_sales_amount,
       sum(coalesce(gross_profit_amount, 0))::DECIMAL(28,2) AS gross_profit_amount,
       sum(coalesce(marketplace_profit, 0))::DECIMAL(28,2) AS marketplace_profit,
       sum(coalesce(fulfillment_fee, 0))::DECIMAL(28,2) AS fulfillment_fee,
       sum(coalesce(commission_fee, 0))::DECIMAL(28,2) AS commission_fee,
       sum(coalesce(advertising_fee, 0))::DECIMAL(28,2) AS advertising_fee
FROM p GROUP BY sku_no, marketplace, country
