-- uses: sales
SELECT country, payment_type, avg(price) AS mean_price
FROM sales
WHERE price IS NOT NULL
GROUP BY ALL
