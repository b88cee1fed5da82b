-- Product codes under several product lines; customers under several countries.
SELECT 'product_line' AS attribute, product_code AS key_value,
       list_sort(list_distinct(list(product_line) FILTER (WHERE product_line IS NOT NULL))) AS distinct_values,
       COUNT(*) AS lines
FROM order_lines WHERE product_code IS NOT NULL
GROUP BY product_code
HAVING COUNT(DISTINCT product_line) >= 2
UNION ALL
SELECT 'country' AS attribute, customer_name AS key_value,
       list_sort(list_distinct(list(country) FILTER (WHERE country IS NOT NULL))) AS distinct_values,
       COUNT(*) AS lines
FROM order_lines WHERE customer_name IS NOT NULL
GROUP BY customer_name
HAVING COUNT(DISTINCT country) >= 2
