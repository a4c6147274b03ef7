SELECT
    stroke, smoking_status, count(*) AS n,
    (sum(n) OVER (PARTITION BY stroke))::BIGINT AS total,
    100 * n / total AS pct
FROM patient_demographics JOIN patient_health USING (id)
WHERE stroke IS NOT NULL
GROUP BY stroke, smoking_status
