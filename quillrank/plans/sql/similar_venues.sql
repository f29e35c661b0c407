WITH circles AS (SELECT venue, member, count(*) OVER (PARTITION BY venue) AS size FROM kept GROUP BY venue, member),
compared AS (
    SELECT a.venue, b.venue AS other_venue, count(*) AS shared, count(*) / (a.size + b.size - count(*)) AS similarity
    FROM circles AS a JOIN circles AS b USING (member)
    WHERE a.venue <> b.venue
    GROUP BY a.venue, b.venue, a.size, b.size
)
SELECT
    venue,
    row_number() OVER (PARTITION BY venue ORDER BY similarity DESC, other_venue)::int AS place,
    other_venue,
    shared,
    similarity
FROM compared
WHERE shared >= 3
QUALIFY place <= 5
