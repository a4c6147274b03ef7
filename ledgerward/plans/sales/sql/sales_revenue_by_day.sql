-- uses: sales
SELECT day(transaction_date)::INT AS day, country, sum(price)::BIGINT AS revenue
FROM sales
WHERE price IS NOT NULL AND transaction_date IS NOT NULL
GROUP BY ALL
