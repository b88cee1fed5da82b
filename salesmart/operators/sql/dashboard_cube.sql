-- Sales figures for every subset of four dimensions.
WITH l AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS sales_month, * FROM order_lines)
SELECT concat_ws(',', CASE WHEN GROUPING(sales_month) = 0 THEN 'sales_month' END, CASE WHEN GROUPING(country) = 0 THEN 'country' END,
                 CASE WHEN GROUPING(product_line) = 0 THEN 'product_line' END, CASE WHEN GROUPING(deal_size) = 0 THEN 'deal_size' END) AS grouped_by,
       sales_month, country, product_line, deal_size,
       COUNT(DISTINCT order_number) AS total_orders, COUNT(DISTINCT customer_name) AS unique_customers,
       CAST(SUM(quantity) AS BIGINT) AS total_units_sold, CAST(SUM(total_amount) AS DECIMAL(20,2)) AS total_revenue, COUNT(*) AS total_order_lines
FROM l GROUP BY CUBE (sales_month, country, product_line, deal_size) HAVING COUNT(*) > 0
