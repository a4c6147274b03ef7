-- uses: complete
WITH outcomes AS (
    SELECT
        stroke,
        stddev_samp(avg_glucose_level) * pow(count(*), -0.2) AS h,
        min(avg_glucose_level) - 3 * h AS a,
        max(avg_glucose_level) + 3 * h AS b
    FROM complete
    GROUP BY stroke
    HAVING count(DISTINCT avg_glucose_level) > 1
), grid AS (
    SELECT stroke, h, grid_no::INT AS grid_no, a + grid_no * (b - a) / 199 AS glucose
    FROM (SELECT *, unnest(range(200)) AS grid_no FROM outcomes)
), curves AS (
    SELECT
        stroke, grid_no, glucose,
        avg(exp(-pow((glucose - avg_glucose_level) / h, 2) / 2) / h / sqrt(2 * pi())) AS density
    FROM grid JOIN complete USING (stroke)
    GROUP BY ALL
)
SELECT * REPLACE (CASE WHEN density < 1e-15 THEN 0 ELSE density END AS density) FROM curves
