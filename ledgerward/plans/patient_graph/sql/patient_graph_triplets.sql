-- uses: graph_edges
-- uses: graph_vertices
SELECT
    patient.vertex AS src, outcome.vertex AS dst, weight,
    patient.kind AS src_kind, patient.vertex_key AS src_vertex_key,
    outcome.kind AS dst_kind, outcome.vertex_key AS dst_vertex_key
FROM graph_edges
JOIN graph_vertices AS patient ON patient.kind = 'patient' AND patient.vertex_key = id
JOIN graph_vertices AS outcome ON outcome.kind = 'outcome' AND outcome.vertex_key = stroke
