-- uses: known_customers
SELECT * REPLACE (CASE gender WHEN 'F' THEN 'Female' ELSE 'Male' END AS gender)
FROM (
    SELECT DISTINCT ON (attrition_flag) attrition_flag, gender, marital_status, count(*) AS n
    FROM known_customers
    GROUP BY attrition_flag, gender, marital_status
    ORDER BY n DESC, gender NULLS LAST, marital_status NULLS LAST
)
