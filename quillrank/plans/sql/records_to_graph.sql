SELECT node, coalesce(list(dst ORDER BY dst) FILTER (dst IS NOT NULL), []) AS neighbors, count(dst) AS out_degree
FROM nodes LEFT JOIN edges ON node = src
GROUP BY node
