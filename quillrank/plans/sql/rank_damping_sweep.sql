WITH RECURSIVE steps (round_no, damping_percent, node, rank) AS (
    SELECT 0, unnest([50, 70, 85, 95]), node, 1::double FROM nodes
    UNION ALL
    SELECT round_no + 1, damping_percent, dst, 1 + damping_percent / 100 * (sum(rank * share) - 1)
    FROM steps JOIN edges ON node = src
    WHERE round_no < 100
    GROUP BY round_no, damping_percent, dst
)
SELECT damping_percent, report, node, rank FROM steps JOIN nodes USING (node) WHERE round_no = 100
