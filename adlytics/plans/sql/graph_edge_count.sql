-- Edges whose source is greater than the target.
SELECT count(*) FILTER (WHERE src > dst) AS ct FROM graph_edges
