-- uses: mean_filled
SELECT stroke, bmi_class, count(*) FILTER (bmi_class = own_class) AS n, 100 * n / count(*) AS pct
FROM (
    SELECT stroke, unnest(['under', 'normal', 'overweight', 'obese']) AS bmi_class, CASE
        WHEN bmi <= 18.5 THEN 'under'
        WHEN bmi <= 25 THEN 'normal'
        WHEN bmi <= 30 THEN 'overweight'
        ELSE 'obese'
    END AS own_class
    FROM mean_filled
    WHERE stroke IS NOT NULL AND bmi IS NOT NULL
)
GROUP BY stroke, bmi_class
