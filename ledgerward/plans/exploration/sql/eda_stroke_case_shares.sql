-- uses: complete
WITH cases AS (FROM complete WHERE stroke = 1)
SELECT 'work_type' AS question, work_type AS category, count(*) AS n, 100 * n / sum(n) OVER () AS pct
FROM cases
GROUP BY work_type
UNION ALL
SELECT 'smoker_gender', gender, count(*) AS n, 100 * n / sum(n) OVER ()
FROM cases
WHERE smoking_status = 'smokes'
GROUP BY gender
UNION ALL
SELECT 'habit', habit, count(*) FILTER (applies) AS n, 100 * n / count(*)
FROM (
    SELECT
        smoking_status = 'smokes' AS smokes,
        smoking_status IN ('smokes', 'formerly smoked') AS ever_smoked,
        smoking_status = 'smokes' AND bmi > 25 AS high_bmi_smoker
    FROM cases
) UNPIVOT (applies FOR habit IN (smokes, ever_smoked, high_bmi_smoker))
GROUP BY habit
