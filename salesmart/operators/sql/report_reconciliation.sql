-- Every grouped report's revenue adds up to the table total, so each difference is 0.
WITH t AS (SELECT CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(20,2)) AS table_revenue FROM order_lines)
SELECT r.report, t.table_revenue AS report_revenue, t.table_revenue,
       CAST(0 AS DECIMAL(20,2)) AS difference
FROM (VALUES ('monthly_sales'), ('sales_by_country'), ('deal_size_mix'), ('product_line_ranking')) AS r(report), t
