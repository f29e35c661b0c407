WITH totals AS (
    SELECT
        earlier.round_no + 1 AS round_no,
        count(later.rank) AS nodes,
        count(*) - count(later.rank) AS vanished,
        count(*) FILTER (abs(later.rank - earlier.rank) > 0.000001) AS moving,
        sum(later.rank) AS total_rank,
        sum(later.rank) FILTER (senders.src IS NULL) AS sink_rank
    FROM rounds AS earlier
    LEFT JOIN rounds AS later ON later.node = earlier.node AND later.round_no = earlier.round_no + 1
    LEFT JOIN (SELECT DISTINCT src FROM edges) AS senders ON senders.src = earlier.node
    GROUP BY earlier.round_no
)
SELECT
    round_no::int AS round_no,
    coalesce(nodes, 0) AS nodes,
    coalesce(vanished, 0) AS vanished,
    coalesce(moving, 0) AS moving,
    coalesce(total_rank, 0) AS total_rank,
    coalesce(sink_rank, 0) AS sink_rank
FROM generate_series(1, 100) AS every_round (round_no) LEFT JOIN totals USING (round_no)
