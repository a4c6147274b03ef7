-- uses: sales
SELECT state, payment_type, sum(price)::BIGINT AS revenue
FROM sales
WHERE price IS NOT NULL
GROUP BY state, payment_type
QUALIFY revenue = max(revenue) OVER (PARTITION BY state)
