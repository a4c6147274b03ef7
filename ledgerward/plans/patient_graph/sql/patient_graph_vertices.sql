-- uses: graph_vertices
FROM graph_vertices
