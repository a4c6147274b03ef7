-- The training table, with null in place of the randomly drawn BMI.
WITH coded AS (
    SELECT
        id,
        list_position(['Male', 'Female'], gender) - 1 AS gender,
        TRY_CAST(round(age) AS INT) AS age,
        len([oldest FOR oldest IN [11, 18, 26, 59] IF oldest < round(age)])::INT AS age_range,
        hypertension,
        heart_disease,
        list_position(['No', 'Yes'], ever_married) - 1 AS ever_married,
        list_position(
            ['Never_worked', 'children', 'Govt_job', 'Private', 'Self-employed'], work_type
        ) - 1 AS work_type,
        list_position(['Rural', 'Urban'], residence_type) - 1 AS residence_type,
        avg_glucose_level,
        CASE WHEN regexp_full_match(bmi, ' *\d+(\.\d+)? *')
            THEN round(trim(bmi)::DECIMAL(38, 24), 1)::DOUBLE
        END AS bmi,
        list_position(['never smoked', 'smokes', 'formerly smoked', 'Unknown'], smoking_status) - 1
            AS smoking_status,
        stroke
    FROM patients_raw
    WHERE isfinite(age) AND isfinite(avg_glucose_level)
)
SELECT *, bmi IS NULL AS bmi_filled FROM coded WHERE COLUMNS(* EXCLUDE (age, bmi)) IS NOT NULL
