-- uses: sales
SELECT country, payment_type, count(*) AS n
FROM sales
GROUP BY country, payment_type
QUALIFY n > min(n) OVER (PARTITION BY country) AND n < max(n) OVER (PARTITION BY country)
