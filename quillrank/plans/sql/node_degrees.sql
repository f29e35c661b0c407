SELECT
    node,
    report,
    (SELECT count(*) FROM edges WHERE src = node) AS out_degree,
    (SELECT count(*) FROM edges WHERE dst = node) AS in_degree
FROM nodes
