SELECT work_type, avg(age) AS mean_age
FROM patient_demographics JOIN patient_health USING (id)
WHERE stroke = 1
GROUP BY work_type
