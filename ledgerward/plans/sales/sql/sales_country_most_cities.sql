-- uses: sales
SELECT country, count(DISTINCT city) AS n_cities
FROM sales
WHERE country IS NOT NULL AND city IS NOT NULL
GROUP BY country
ORDER BY n_cities DESC, country
LIMIT 1
