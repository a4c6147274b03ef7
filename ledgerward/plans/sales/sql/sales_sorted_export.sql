-- uses: sales
SELECT
    sale_id,
    row_number() OVER (ORDER BY transaction_date NULLS LAST, sale_id) - 1 AS row_index,
    transaction_date AS transaction_time,
    price
FROM sales
