-- uses: sales
SELECT country, name, account_created
FROM sales
WHERE account_created IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY country ORDER BY account_created DESC, name NULLS LAST) = 1
