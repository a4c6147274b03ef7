-- uses: graph_edges
SELECT id AS patient_id, stroke, weight
FROM graph_edges
WHERE id IN (SELECT id FROM patients_numeric WHERE hypertension = 1 AND age < 60)
