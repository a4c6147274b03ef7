-- uses: complete
WITH classified AS (
    FROM (
        SELECT
            id, stroke, gender, smoking_status,
            CASE WHEN age >= 18 THEN work_type END AS work_type,
            heart_disease::VARCHAR AS heart_disease,
            CASE
                WHEN age <= 0 THEN NULL
                WHEN age <= 6 THEN 'infant'
                WHEN age <= 12 THEN 'child'
                WHEN age <= 20 THEN 'adolescent'
                WHEN age <= 25 THEN 'young'
                WHEN age <= 60 THEN 'adult'
                WHEN age <= 100 THEN 'senior'
            END AS life_stage
        FROM complete
    ) UNPIVOT (category FOR dimension IN (work_type, smoking_status, heart_disease, life_stage))
)
SELECT
    dimension, stroke, gender, category, count(id) AS n,
    n / sum(n) OVER (PARTITION BY dimension, stroke, gender) AS share
FROM (SELECT DISTINCT dimension, stroke, gender FROM classified)
JOIN (SELECT DISTINCT dimension, stroke, category FROM classified) USING (dimension, stroke)
LEFT JOIN classified USING (dimension, stroke, gender, category)
GROUP BY dimension, stroke, gender, category
