-- uses: fully_recorded
SELECT column_name, category, stroke, count(*) AS n
FROM (
    SELECT stroke, COLUMNS(* EXCLUDE (id, age, avg_glucose_level, bmi, stroke))::VARCHAR
    FROM fully_recorded
) UNPIVOT (category FOR column_name IN (COLUMNS(* EXCLUDE stroke)))
GROUP BY ALL
