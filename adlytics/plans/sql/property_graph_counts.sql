-- Postdoc vertices and descending edges.
WITH built AS (
  SELECT vid, name, role FROM graph_vertices
  UNION ALL
  SELECT vid, 'John Doe', 'Missing' FROM (SELECT src AS vid FROM graph_edges UNION SELECT dst FROM graph_edges)
  WHERE vid NOT IN (SELECT vid FROM graph_vertices)
)
SELECT (SELECT count(*) FILTER (WHERE role = 'postdoc') FROM built) AS postdoc_vertices, (SELECT count(*) FILTER (WHERE src > dst) FROM graph_edges) AS descending_edges
