-- The patients in id order, followed by the outcomes.
-- uses: graph_edges
SELECT row_number() OVER (ORDER BY kind = 'outcome', vertex_key) - 1 AS vertex, *
FROM (
    SELECT 'patient' AS kind, id AS vertex_key FROM patients_numeric
    UNION
    SELECT 'outcome', stroke FROM graph_edges
)
