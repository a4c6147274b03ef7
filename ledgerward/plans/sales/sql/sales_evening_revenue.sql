-- uses: sales
SELECT country, product, sum(price)::BIGINT AS revenue
FROM sales
WHERE price IS NOT NULL AND hour(transaction_date) >= 18
GROUP BY ALL
