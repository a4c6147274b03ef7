-- uses: known_customers
SELECT gender, card_category, count(*) AS n
FROM known_customers
GROUP BY gender, card_category
QUALIFY row_number() OVER (PARTITION BY gender ORDER BY n DESC, card_category NULLS LAST) = 1
