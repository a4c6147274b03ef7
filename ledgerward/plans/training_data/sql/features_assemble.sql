SELECT
    id, stroke,
    (dense_rank() OVER (ORDER BY frequency DESC, stroke) - 1)::INT AS label,
    [gender, age, age_range, hypertension, heart_disease, ever_married, work_type, residence_type,
        avg_glucose_level, bmi, smoking_status]::DOUBLE[] AS features
FROM (
    SELECT *, count(*) OVER (PARTITION BY stroke) AS frequency
    FROM patients_numeric
    WHERE isfinite(COLUMNS(*)::DOUBLE)
)
