WITH two_steps AS (
    SELECT a.src, b.dst, count(*) AS shared
    FROM coauthors AS a JOIN coauthors AS b ON a.dst = b.src AND a.src <> b.dst
    GROUP BY a.src, b.dst
)
SELECT
    src AS member,
    row_number() OVER (PARTITION BY src ORDER BY shared DESC, dst)::int AS place,
    dst AS candidate,
    shared
FROM two_steps ANTI JOIN coauthors USING (src, dst)
WHERE shared >= 2
QUALIFY place <= 5
