-- Twenty bins for each outcome, of glucose and of BMI.
-- uses: complete
WITH ranged AS (
    SELECT
        measure, stroke, x,
        CASE WHEN min(x) OVER own = max(x) OVER own THEN 0.5 ELSE 0 END AS padding,
        min(x) OVER own - padding AS a,
        max(x) OVER own + padding AS b
    FROM complete UNPIVOT (x FOR measure IN (avg_glucose_level, bmi))
    WINDOW own AS (PARTITION BY measure, stroke)
)
SELECT
    measure, stroke, bin::INT AS bin,
    a + bin * (b - a) / 20 AS lo,
    a + (bin + 1) * (b - a) / 20 AS hi,
    count(*) FILTER (bin = least(floor(20 * (x - a) / (b - a)), 19)) AS n,
    n / count(*) / ((b - a) / 20) AS density
FROM (SELECT *, unnest(range(20)) AS bin FROM ranged)
GROUP BY measure, stroke, bin, a, b
