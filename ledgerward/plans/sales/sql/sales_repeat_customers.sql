-- uses: sales
SELECT name, country, account_created, count(*) AS n
FROM sales
WHERE account_created IS NOT NULL
GROUP BY ALL
HAVING n > 1
