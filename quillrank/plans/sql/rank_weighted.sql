WITH RECURSIVE links AS (
    SELECT src, dst, count(*) / sum(count(*)) OVER (PARTITION BY src) AS share FROM record_edges GROUP BY src, dst
),
steps (round_no, node, rank) AS (
    SELECT 0, node, 1::double FROM nodes
    UNION ALL
    SELECT round_no + 1, dst, 0.15 + 0.85 * sum(rank * share)
    FROM steps JOIN links ON node = src
    WHERE round_no < 100
    GROUP BY round_no, dst
)
SELECT report, node, rank FROM steps JOIN nodes USING (node) WHERE round_no = 100
