SELECT record_id, src AS node, coalesce(list(dst ORDER BY dst) FILTER (dst IS NOT NULL), []) AS neighbors
FROM (SELECT * FROM record_edges UNION SELECT record_id, venue, NULL FROM kept)
GROUP BY record_id, src
