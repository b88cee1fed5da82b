-- Stored lines whose amount differs from quantity x unit price.
SELECT id, order_number, order_line_number, quantity, unit_price, total_amount,
       CAST(CAST(quantity AS DECIMAL(10,0)) * unit_price AS DECIMAL(21,2)) AS expected_amount,
       CAST(total_amount - CAST(quantity AS DECIMAL(10,0)) * unit_price AS DECIMAL(22,2)) AS difference
FROM order_lines
WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND total_amount IS NOT NULL
  AND total_amount <> CAST(quantity AS DECIMAL(10,0)) * unit_price
