-- uses: known_customers
SELECT DISTINCT ON (education_level) education_level, income_category, count(*) AS n
FROM known_customers
GROUP BY education_level, income_category
ORDER BY n DESC, income_category NULLS LAST
