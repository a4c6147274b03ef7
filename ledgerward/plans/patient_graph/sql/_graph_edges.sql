-- One edge per patient and outcome among the examinations with a known smoking status.
SELECT id, stroke, count(*) AS weight
FROM patients_numeric
WHERE stroke IS NOT NULL AND smoking_status <> 3
GROUP BY ALL
