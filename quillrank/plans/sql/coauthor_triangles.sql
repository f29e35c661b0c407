WITH closed AS (
    SELECT a.src, count(*) AS found
    FROM coauthors AS a
    JOIN coauthors AS b ON a.src = b.src AND a.dst < b.dst
    JOIN coauthors AS c ON c.src = a.dst AND c.dst = b.dst
    GROUP BY a.src
)
SELECT
    src AS member,
    count(*) AS coauthors,
    coalesce(found, 0) AS triangles,
    coalesce(2 * found / (count(*) * (count(*) - 1)), 0) AS clustering
FROM coauthors LEFT JOIN closed USING (src)
GROUP BY src, found
