-- uses: sales
SELECT country, city, sum(price)::BIGINT AS revenue
FROM sales
WHERE price IS NOT NULL
GROUP BY country, city
QUALIFY row_number() OVER (PARTITION BY country ORDER BY revenue DESC, city NULLS LAST) = 1
