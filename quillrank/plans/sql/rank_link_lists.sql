WITH RECURSIVE links AS (
    SELECT src, dst, 1 / count(*) OVER (PARTITION BY src) AS share
    FROM (SELECT DISTINCT node_name AS src, unnest(neighbors) AS dst FROM link_lists)
    WHERE dst IS NOT NULL
),
steps (round_no, node, rank) AS (
    SELECT DISTINCT 0, src, 1::double FROM links
    UNION ALL
    SELECT round_no + 1, dst, 0.15 + 0.85 * sum(rank * share)
    FROM steps JOIN links ON node = src
    WHERE round_no < 100
    GROUP BY round_no, dst
)
SELECT node, rank FROM steps WHERE round_no = 100
