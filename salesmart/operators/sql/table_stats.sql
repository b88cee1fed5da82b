-- One row: rows, first and last order date, total sales, customers, product lines.
SELECT COUNT(*) AS total_records,
       MIN(order_date) AS earliest_date,
       MAX(order_date) AS latest_date,
       CAST(SUM(total_amount) AS DECIMAL(20,2)) AS total_sales,
       COUNT(DISTINCT customer_name) AS unique_customers,
       COUNT(DISTINCT product_line) AS product_lines
FROM order_lines
