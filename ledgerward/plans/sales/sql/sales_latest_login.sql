-- uses: sales
SELECT country, name, last_login
FROM sales
WHERE last_login IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY country ORDER BY last_login DESC, name NULLS LAST) = 1
