SELECT
    (row_number() OVER (ORDER BY price DESC, sale_id))::INT AS place,
    sale_id, price, name, country, product
FROM card_sales
WHERE price IS NOT NULL
QUALIFY place <= 20
