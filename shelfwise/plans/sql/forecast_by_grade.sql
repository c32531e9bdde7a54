-- Six-month forecast for SKUs of grade A or B.
WITH g AS (SELECT sku_no, arg_max(grade, sku_id) AS grade FROM (
             SELECT sku_no, sku_id,
                    upper(trim(CASE WHEN json_valid(stock_grade_json) AND json_type(stock_grade_json) = 'OBJECT'
                                    THEN json_extract_string(stock_grade_json, '$.grade') END)) AS grade
             FROM sku_master WHERE sku_no IS NOT NULL) x WHERE grade IS NOT NULL GROUP BY sku_no),
f AS ({{monthly_sales_forecast}})
SELECT f.team, f.sku_no, f.month, f.forecast_qty, g.grade FROM f JOIN g ON g.sku_no = f.sku_no WHERE g.grade IN ('A', 'B')
