-- Each vertex with the lowest patient id that it can reach.
-- uses: graph_edges
WITH RECURSIVE neighbours AS (
    SELECT DISTINCT a.stroke AS origin, b.stroke
    FROM graph_edges AS a JOIN graph_edges AS b USING (id)
), reach AS (
    FROM neighbours
    UNION
    SELECT reach.origin, neighbours.stroke
    FROM reach JOIN neighbours ON reach.stroke = neighbours.origin
), outcomes AS (
    SELECT origin AS stroke, min(id) AS component
    FROM reach JOIN graph_edges USING (stroke)
    GROUP BY origin
)
SELECT 'outcome' AS kind, stroke::BIGINT AS vertex_key, component FROM outcomes
UNION
SELECT 'patient', id, coalesce(component, id)
FROM (SELECT DISTINCT id FROM patients_numeric)
LEFT JOIN graph_edges USING (id)
LEFT JOIN outcomes USING (stroke)
