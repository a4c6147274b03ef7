-- uses: sales
SELECT payment_type, state, country, count(*) AS n FROM sales GROUP BY ALL
