-- uses: graph_edges
-- uses: graph_components
SELECT
    component_size,
    count(*) AS n_components,
    (SELECT count(*) FROM graph_components) AS total_vertices,
    (SELECT count(*) FROM graph_edges) AS total_edges,
    (SELECT count(DISTINCT component) FROM graph_components) AS total_components
FROM (SELECT count(*) AS component_size FROM graph_components GROUP BY component)
GROUP BY component_size
ORDER BY component_size
