SELECT ever_married, stroke, count(*) AS n, 100 * n / sum(n) OVER (PARTITION BY ever_married) AS pct
FROM patient_demographics JOIN patient_health USING (id)
GROUP BY ever_married, stroke
