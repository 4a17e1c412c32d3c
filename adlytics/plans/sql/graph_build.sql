-- Property-graph vertices with defaults for missing endpoints.
WITH built AS (
  SELECT vid, name, role FROM graph_vertices
  UNION ALL
  SELECT vid, 'John Doe', 'Missing' FROM (SELECT src AS vid FROM graph_edges UNION SELECT dst FROM graph_edges)
  WHERE vid NOT IN (SELECT vid FROM graph_vertices)
)
SELECT vid, name, role FROM built
