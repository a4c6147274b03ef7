-- uses: sales
SELECT hour(transaction_date)::INT AS hour, count(*) AS n FROM sales GROUP BY ALL
