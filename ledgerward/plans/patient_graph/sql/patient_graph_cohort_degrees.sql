-- uses: graph_edges
SELECT stroke, count(*) AS in_degree
FROM graph_edges
WHERE id IN (SELECT id FROM patients_numeric WHERE hypertension = 1 AND age < 60)
GROUP BY stroke
ORDER BY in_degree DESC, stroke
LIMIT 5
