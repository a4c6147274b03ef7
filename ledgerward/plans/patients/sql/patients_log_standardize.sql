-- uses: complete
WITH logs AS (
    SELECT
        id,
        CASE WHEN age + 10 > 0 THEN 3 * ln(age + 10) END AS age_log,
        CASE WHEN avg_glucose_level + 10 > 0 THEN 2 * ln(avg_glucose_level + 10) END AS glucose_log,
        2 * ln(bmi + 10) AS bmi_log
    FROM complete
)
SELECT *, CASE
    WHEN stddev_pop(COLUMNS('(.*)_log')) OVER () = 0 THEN COLUMNS('(.*)_log') * 0
    ELSE (COLUMNS('(.*)_log') - avg(COLUMNS('(.*)_log')) OVER ())
        / stddev_pop(COLUMNS('(.*)_log')) OVER ()
END AS '\1_z'
FROM logs
