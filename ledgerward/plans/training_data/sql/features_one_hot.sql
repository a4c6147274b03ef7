-- uses: complete
WITH cells AS (
    SELECT id, hypertension, column_name, value
    FROM complete UNPIVOT (
        value FOR column_name IN (gender, ever_married, work_type, residence_type, smoking_status)
    )
), learned AS (
    SELECT column_name, list(value ORDER BY n DESC, value) AS levels
    FROM (SELECT column_name, value, count(*) AS n FROM cells GROUP BY ALL)
    GROUP BY column_name
), encoded AS (
    SELECT
        id,
        map(list(column_name), list([(level = value)::DOUBLE FOR level IN levels[:-2]])) AS slots,
        first([(level = value)::DOUBLE * hypertension FOR level IN levels])
            FILTER (column_name = 'work_type') AS interaction
    FROM cells JOIN learned USING (column_name)
    GROUP BY id
)
SELECT id, stroke, flatten([
    slots['gender'], [age, hypertension, heart_disease], slots['ever_married'], slots['work_type'],
    slots['residence_type'], [avg_glucose_level, bmi], slots['smoking_status'], interaction
]) AS features
FROM complete JOIN encoded USING (id)
