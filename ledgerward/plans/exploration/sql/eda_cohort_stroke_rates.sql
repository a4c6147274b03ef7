-- uses: complete
SELECT
    cohort,
    count(*) FILTER (member) AS n,
    count(*) FILTER (member AND stroke = 1) AS n_stroke,
    100 * n_stroke / nullif(n, 0) AS pct
FROM (
    SELECT
        stroke,
        true AS "all",
        hypertension = 1 AS hypertension,
        heart_disease = 1 AS heart_disease,
        gender = 'Female' AS female,
        gender = 'Male' AS male,
        gender = 'Female' AND avg_glucose_level > 140 AS diabetic_women,
        bmi < 25 AS bmi_healthy,
        bmi > 25 AND bmi < 30 AS bmi_overweight,
        bmi > 30 AS bmi_obese
    FROM complete
) UNPIVOT (member FOR cohort IN (COLUMNS(* EXCLUDE stroke)))
GROUP BY cohort
