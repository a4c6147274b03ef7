SELECT stroke, gender, count(*) AS n, 100 * n / sum(n) OVER (PARTITION BY stroke) AS pct
FROM patients_raw
WHERE stroke IS NOT NULL AND gender <> 'Other'
GROUP BY stroke, gender
