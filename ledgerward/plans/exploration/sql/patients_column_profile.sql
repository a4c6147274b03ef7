-- uses: register
SELECT
    column_name, 'number' AS kind, count(value) AS n_present, count(*) - count(value) AS n_missing,
    count(DISTINCT value) AS n_distinct, avg(value) AS mean, stddev_samp(value) AS std,
    min(value) AS minimum, max(value) AS maximum
FROM (
    SELECT column_name, CASE WHEN isfinite(number) THEN number END AS value
    FROM register UNPIVOT INCLUDE NULLS (
        number FOR column_name IN (age, hypertension, heart_disease, avg_glucose_level, bmi, stroke)
    )
)
GROUP BY column_name
UNION ALL BY NAME
SELECT
    column_name, 'text' AS kind, count(value) AS n_present, count(*) - count(value) AS n_missing,
    count(DISTINCT value) AS n_distinct
FROM register UNPIVOT INCLUDE NULLS (
    value FOR column_name IN (gender, ever_married, work_type, residence_type, smoking_status)
)
GROUP BY column_name
