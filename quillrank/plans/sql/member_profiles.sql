WITH usage AS (SELECT member, venue, count(*) AS uses FROM kept GROUP BY member, venue)
SELECT
    member,
    count(record_id) AS records,
    (SELECT count(*) FROM coauthors WHERE src = member) AS coauthors,
    count(DISTINCT venue) AS venues,
    min(pub_year) AS first_year,
    max(pub_year) AS last_year,
    first(venue ORDER BY uses DESC, venue) AS top_venue
FROM members LEFT JOIN kept USING (member) LEFT JOIN usage USING (member, venue)
GROUP BY member
