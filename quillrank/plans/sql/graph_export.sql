WITH numbered AS (SELECT node, row_number() OVER (ORDER BY node) - 1 AS id FROM nodes)
SELECT sender.id AS src_id, receiver.id AS dst_id, src, dst
FROM edges
JOIN numbered AS sender ON sender.node = src
JOIN numbered AS receiver ON receiver.node = dst
