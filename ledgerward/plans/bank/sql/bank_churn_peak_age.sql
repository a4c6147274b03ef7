-- uses: known_customers
WITH ages AS (
    SELECT customer_age, count(*) AS n, (sum(months_on_book) // count(*))::BIGINT AS mean_months
    FROM known_customers
    WHERE attrition_flag = 'Attrited Customer'
        AND customer_age IS NOT NULL AND months_on_book IS NOT NULL
    GROUP BY customer_age
)
(SELECT 'count' AS ranked_by, * FROM ages ORDER BY n DESC, customer_age LIMIT 1)
UNION ALL
(SELECT 'mean', * FROM ages ORDER BY mean_months DESC, customer_age LIMIT 1)
