-- uses: graph_edges
-- uses: graph_vertices
SELECT
    patient.vertex_key AS patient_id, stroke, coalesce(weight, 0) AS weight,
    patient.vertex AS src, outcome.vertex AS dst
FROM graph_vertices AS patient
LEFT JOIN graph_edges ON id = patient.vertex_key
LEFT JOIN graph_vertices AS outcome ON outcome.kind = 'outcome' AND outcome.vertex_key = stroke
WHERE patient.kind = 'patient'
