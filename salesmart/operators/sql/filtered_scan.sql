-- USA lines ordered from 2020-03-01 (inclusive) to 2020-06-01 (exclusive).
SELECT * FROM order_lines
WHERE order_date >= DATE '2020-03-01' AND order_date < DATE '2020-06-01' AND country = 'USA'
