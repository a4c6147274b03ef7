-- uses: sales
SELECT country, payment_type, sum(price)::BIGINT AS revenue
FROM sales
WHERE price IS NOT NULL
GROUP BY ALL
