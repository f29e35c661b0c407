WITH links AS (
    SELECT side, record_key, a.member AS src, b.member AS dst
    FROM version_credits AS a JOIN version_credits AS b USING (side, record_key, venue)
    WHERE a.member <> b.member
    UNION
    SELECT side, record_key, member, venue FROM version_credits WHERE venue IS NOT NULL
)
SELECT
    src,
    dst,
    count(*) FILTER (side = 'before') AS records_before,
    count(*) FILTER (side = 'after') AS records_after,
    CASE WHEN records_before = 0 THEN 'added' WHEN records_after = 0 THEN 'removed' ELSE 'recounted' END AS status
FROM links
GROUP BY src, dst
HAVING records_before <> records_after
