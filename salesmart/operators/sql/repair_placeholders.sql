WITH customer AS (
    SELECT order_number, customer_name AS name, row_number() OVER (PARTITION BY order_number ORDER BY count(*) DESC, customer_name) AS place
    FROM order_lines WHERE customer_name <> 'Unknown Customer' GROUP BY order_number, customer_name
), land AS (
    SELECT order_number, country AS name, row_number() OVER (PARTITION BY order_number ORDER BY count(*) DESC, country) AS place
    FROM order_lines WHERE country <> 'Unknown' GROUP BY order_number, country
), line AS (
    SELECT product_code, product_line AS name, row_number() OVER (PARTITION BY product_code ORDER BY count(*) DESC, product_line) AS place
    FROM order_lines WHERE product_line <> 'Uncategorized' GROUP BY product_code, product_line
), found AS (
    SELECT o.*, CASE WHEN coalesce(o.customer_name, 'Unknown Customer') = 'Unknown Customer' THEN c.name END AS new_customer,
           CASE WHEN coalesce(o.country, 'Unknown') = 'Unknown' THEN l.name END AS new_country,
           CASE WHEN coalesce(o.product_line, 'Uncategorized') = 'Uncategorized' THEN p.name END AS new_line
    FROM order_lines o LEFT JOIN customer c ON c.order_number = o.order_number AND c.place = 1
    LEFT JOIN land l ON l.order_number = o.order_number AND l.place = 1
    LEFT JOIN line p ON p.product_code = o.product_code AND p.place = 1
)
SELECT id, order_number, order_line_number, order_date, status, product_code, coalesce(new_line, product_line) AS product_line,
       coalesce(new_customer, customer_name) AS customer_name, coalesce(new_country, country) AS country, quantity, unit_price,
       total_amount, deal_size, created_at,
       list_filter([CASE WHEN new_customer IS NOT NULL THEN 'customer_name' END, CASE WHEN new_country IS NOT NULL THEN 'country' END,
                    CASE WHEN new_line IS NOT NULL THEN 'product_line' END], lambda x: x IS NOT NULL) AS repaired
FROM found
