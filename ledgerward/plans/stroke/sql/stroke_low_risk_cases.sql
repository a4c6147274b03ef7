-- uses: uploaded_pairs
SELECT work_type, smoking_status, count(*) AS n
FROM uploaded_pairs
WHERE stroke = 1 AND hypertension = 0 AND heart_disease = 0
    AND age >= 18 AND avg_glucose_level BETWEEN 70 AND 126
GROUP BY ALL
ORDER BY n DESC
