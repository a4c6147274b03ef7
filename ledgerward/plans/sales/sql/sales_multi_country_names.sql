-- uses: sales
SELECT name, count(DISTINCT country) AS n_countries
FROM sales
WHERE name IS NOT NULL
GROUP BY name
HAVING n_countries > 1
