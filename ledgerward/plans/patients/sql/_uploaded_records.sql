-- The strictly typed records of the uploads, and one marked row per malformed file.
WITH files AS (
    SELECT file_id, half, CASE WHEN json_valid(body) THEN
        CASE json_type(body) WHEN 'ARRAY' THEN body::JSON -> '$[*]' ELSE [body::JSON] END
    END AS elements
    FROM patient_json_files
), checked AS (
    SELECT
        file_id, half,
        elements IS NULL
            OR len([e FOR e IN elements IF json_type(e) IS DISTINCT FROM 'OBJECT']) > 0 AS malformed,
        CASE WHEN malformed THEN ['{}'::JSON] ELSE elements END AS records
    FROM files
), keyed AS (
    SELECT
        file_id, record_no, half, malformed,
        [CASE WHEN json_type(r -> k) = 'VARCHAR' THEN r ->> k END
            FOR k IN ['gender', 'ever_married', 'work_type', 'residence_type', 'smoking_status']
        ] AS texts,
        [CASE WHEN json_type(r -> k) IN ('BIGINT', 'UBIGINT') THEN r ->> k END
            FOR k IN ['id', 'age', 'hypertension', 'heart_disease', 'stroke']
        ] AS wholes,
        [CASE WHEN json_type(r -> k) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (r ->> k)::DOUBLE END
            FOR k IN ['avg_glucose_level', 'bmi']
        ] AS numbers
    FROM (
        SELECT *, unnest(records) AS r, (generate_subscripts(records, 1) - 1)::INT AS record_no
        FROM checked
    )
)
SELECT
    file_id, record_no, half, malformed,
    TRY_CAST(wholes[1] AS BIGINT) AS id, texts[1] AS gender, TRY_CAST(wholes[2] AS INT) AS age,
    TRY_CAST(wholes[3] AS INT) AS hypertension, TRY_CAST(wholes[4] AS INT) AS heart_disease,
    texts[2] AS ever_married, texts[3] AS work_type, texts[4] AS residence_type,
    numbers[1] AS avg_glucose_level, numbers[2] AS bmi, texts[5] AS smoking_status,
    TRY_CAST(wholes[5] AS INT) AS stroke
FROM keyed
