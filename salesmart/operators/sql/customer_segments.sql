WITH customers AS (
    SELECT customer_name,
           CAST((SELECT max(order_date) FROM order_lines) - max(order_date) AS INTEGER) AS recency_days,
           count(DISTINCT order_number) AS total_orders,
           CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20, 2)) AS total_revenue
    FROM order_lines WHERE customer_name <> 'Unknown Customer' GROUP BY customer_name
), scores AS (
    SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
           CAST(1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // count(*) OVER () AS INTEGER) AS orders_score,
           CAST(1 + 5 * (rank() OVER (ORDER BY total_revenue) - 1) // count(*) OVER () AS INTEGER) AS revenue_score
    FROM customers
)
SELECT *, concat(recency_score, orders_score, revenue_score) AS segment FROM scores
