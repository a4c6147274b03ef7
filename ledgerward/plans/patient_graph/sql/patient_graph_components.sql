-- uses: graph_components
SELECT *, count(*) OVER (PARTITION BY component) AS component_size FROM graph_components
