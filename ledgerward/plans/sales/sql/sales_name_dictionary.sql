-- uses: sales
SELECT name, row_number() OVER (ORDER BY name) - 1 AS name_code
FROM sales
WHERE name IS NOT NULL
GROUP BY name
