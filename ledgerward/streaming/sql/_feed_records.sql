-- Every feed line with its first twelve fields as numbers, or null where they are none.
SELECT
    line_id, sent_at,
    TRY_CAST(wholes[1] AS BIGINT) AS id, TRY_CAST(wholes[2] AS INT) AS gender,
    TRY_CAST(wholes[3] AS INT) AS age, TRY_CAST(wholes[4] AS INT) AS age_range,
    TRY_CAST(wholes[5] AS INT) AS hypertension, TRY_CAST(wholes[6] AS INT) AS heart_disease,
    TRY_CAST(wholes[7] AS INT) AS ever_married, TRY_CAST(wholes[8] AS INT) AS work_type,
    TRY_CAST(wholes[9] AS INT) AS residence_type, numbers[10]::DOUBLE AS avg_glucose_level,
    numbers[11]::DOUBLE AS bmi, TRY_CAST(wholes[12] AS INT) AS smoking_status
FROM (
    SELECT
        line_id, sent_at,
        [CASE WHEN regexp_full_match(field, ' *-?\d+(\.\d+)? *') THEN trim(field) END
            FOR field IN string_split(line, ',')] AS numbers,
        [split_part(number, '.', 1) FOR number IN numbers] AS wholes
    FROM patient_feed
)
