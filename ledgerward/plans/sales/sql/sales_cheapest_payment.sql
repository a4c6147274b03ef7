-- uses: sales
SELECT country, payment_type, avg(price) AS mean_price
FROM sales
WHERE price IS NOT NULL
GROUP BY country, payment_type
QUALIFY row_number() OVER (PARTITION BY country ORDER BY mean_price, payment_type NULLS LAST) = 1
