-- The whole feed cleaned as one batch: the first valid line per order-line key.
-- The cleaning rules restated in plain SQL over distinct feed lines.
WITH raw AS (
    SELECT DISTINCT file_id, line_no, received_at, ORDERNUMBER, ORDERLINENUMBER, ORDERDATE, STATUS,
           PRODUCTCODE, PRODUCTLINE, CUSTOMERNAME, COUNTRY, QUANTITYORDERED, PRICEEACH, SALES, DEALSIZE
    FROM order_feed
), marked AS (
    SELECT file_id, line_no, received_at,
           CASE WHEN ORDERNUMBER IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'nan', 'n/a', 'null') THEN NULL ELSE ORDERNUMBER END AS t_order,
           CASE WHEN ORDERLINENUMBER IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'nan', 'n/a', 'null') THEN NULL ELSE ORDERLINENUMBER END AS t_line,
           CASE WHEN ORDERDATE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'nan', 'n/a', 'null') THEN NULL ELSE ORDERDATE END AS t_date,
           CASE WHEN STATUS IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'nan', 'n/a', 'null') THEN NULL ELSE STATUS END AS t_status,
           CASE WHEN PRODUCTCODE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'nan', 'n/a', 'null') THEN NULL ELSE PRODUCTCODE END AS product_code,
           CASE WHEN PRODUCTLINE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'nan', 'n/a', 'null') THEN NULL ELSE PRODUCTLINE END AS t_pline,
           CASE WHEN CUSTOMERNAME IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'nan', 'n/a', 'null') THEN NULL ELSE CUSTOMERNAME END AS t_customer,
           CASE WHEN COUNTRY IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'nan', 'n/a', 'null') THEN NULL ELSE COUNTRY END AS t_country,
           CASE WHEN QUANTITYORDERED IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'nan', 'n/a', 'null') THEN NULL ELSE QUANTITYORDERED END AS t_qty,
           CASE WHEN PRICEEACH IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'nan', 'n/a', 'null') THEN NULL ELSE PRICEEACH END AS t_price,
           CASE WHEN SALES IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'nan', 'n/a', 'null') THEN NULL ELSE SALES END AS t_sales,
           CASE WHEN DEALSIZE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'nan', 'n/a', 'null') THEN NULL ELSE DEALSIZE END AS t_deal
    FROM raw
), parsed AS (
    SELECT *,
           trim(t_date, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS d,
           CASE WHEN regexp_full_match(trim(t_order, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trim(t_order, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DECIMAL(38,18)) END AS x_order,
           CASE WHEN regexp_full_match(trim(t_line, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trim(t_line, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DECIMAL(38,18)) END AS x_line,
           CASE WHEN regexp_full_match(trim(t_qty, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trim(t_qty, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DECIMAL(38,18)) END AS x_qty,
           CASE WHEN regexp_full_match(trim(t_price, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trim(t_price, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DECIMAL(38,18)) END AS x_price,
           CASE WHEN regexp_full_match(trim(t_sales, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trim(t_sales, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DECIMAL(38,18)) END AS x_sales
    FROM marked
), dated AS (
    SELECT *, CAST(COALESCE(
        CASE WHEN regexp_full_match(d, '\d{1,2}/\d{1,2}/\d{4} ([01]?\d|2[0-3]):[0-5]\d')
             THEN try_strptime(split_part(d, ' ', 1), '%m/%d/%Y') END,
        CASE WHEN regexp_full_match(d, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(d, '%m/%d/%Y') END,
        CASE WHEN regexp_full_match(d, '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(d, '%Y-%m-%d') END,
        CASE WHEN regexp_full_match(d, '\d{1,2}/\d{1,2}/\d{4} ([01]?\d|2[0-3]):[0-5]\d:[0-5]\d')
             THEN try_strptime(split_part(d, ' ', 1), '%m/%d/%Y') END,
        CASE WHEN regexp_full_match(d, '\d{4}/\d{1,2}/\d{1,2}') THEN try_strptime(d, '%Y/%m/%d') END,
        CASE WHEN regexp_full_match(d, '\d{8}') THEN try_strptime(d, '%Y%m%d') END,
        CASE WHEN regexp_full_match(d, '[A-Za-z]{3} \d{1,2}, \d{4}') THEN try_strptime(d, '%b %d, %Y') END,
        CASE WHEN regexp_full_match(d, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(d, '%d/%m/%Y') END,
        CASE WHEN regexp_full_match(d, '\d{4}-\d{2}-\d{2}[T ]([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?')
             THEN try_strptime(left(d, 10), '%Y-%m-%d') END) AS DATE) AS order_date
    FROM parsed
), tagged AS (
    SELECT *,
           CASE WHEN order_date IS NULL THEN 'bad_date'
                WHEN t_order IS NULL OR t_line IS NULL OR product_code IS NULL OR t_qty IS NULL
                     OR t_price IS NULL OR t_sales IS NULL THEN 'null_critical'
                WHEN (x_order IS NOT NULL AND x_order <> floor(x_order))
                     OR (x_line IS NOT NULL AND x_line <> floor(x_line))
                     OR (x_qty IS NOT NULL AND x_qty <> floor(x_qty)) THEN 'fractional_integer'
                WHEN x_order IS NULL OR x_line IS NULL OR x_qty IS NULL OR x_price IS NULL OR x_sales IS NULL
                     OR x_order NOT BETWEEN -9223372036854775808 AND 9223372036854775807
                     OR x_line NOT BETWEEN -9223372036854775808 AND 9223372036854775807
                     OR x_qty NOT BETWEEN -9223372036854775808 AND 9223372036854775807 THEN 'bad_number'
                WHEN NOT (x_qty > 0 AND x_price >= 0 AND x_sales >= 0) THEN 'out_of_range'
           END AS reason
    FROM dated
), kept AS (
    SELECT *, row_number() OVER (PARTITION BY CAST(x_order AS BIGINT), CAST(x_line AS BIGINT)
                                 ORDER BY received_at, file_id, line_no) AS rn
    FROM tagged WHERE reason IS NULL
)

SELECT file_id, line_no, received_at, CAST(x_order AS BIGINT) AS order_number,
       CAST(x_line AS BIGINT) AS order_line_number, order_date,
       COALESCE(t_status, 'Unknown') AS status, product_code,
       COALESCE(t_pline, 'Uncategorized') AS product_line,
       COALESCE(t_customer, 'Unknown Customer') AS customer_name,
       COALESCE(t_country, 'Unknown') AS country,
       CAST(x_qty AS BIGINT) AS quantity, x_price AS unit_price, x_sales AS total_amount,
       COALESCE(t_deal, 'Unknown') AS deal_size
FROM kept WHERE rn = 1
