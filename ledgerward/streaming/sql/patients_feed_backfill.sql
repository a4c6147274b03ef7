SELECT * EXCLUDE stroke REPLACE (
    CASE WHEN isfinite(avg_glucose_level) THEN avg_glucose_level END AS avg_glucose_level,
    CASE WHEN isfinite(bmi) THEN bmi END AS bmi
)
FROM patients_numeric
