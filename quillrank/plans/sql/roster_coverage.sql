SELECT
    member,
    count(record_id) AS records,
    count(venue) AS venue_records,
    CASE
        WHEN member IN (SELECT node FROM ranks) THEN 'ranked'
        WHEN count(record_id) = 0 THEN 'never_named'
        WHEN count(venue) = 0 THEN 'no_venue'
        ELSE 'vanished'
    END AS status
FROM members LEFT JOIN credits USING (member)
GROUP BY member
