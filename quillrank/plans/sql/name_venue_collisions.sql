SELECT
    venue,
    venue IN (SELECT alias FROM roster) AS is_alias,
    venue IN (SELECT member FROM members) AS is_member,
    count(DISTINCT record_id) AS records,
    count(*) FILTER (member = venue) AS self_link_records
FROM kept
WHERE venue IN (SELECT alias FROM roster UNION SELECT member FROM members)
GROUP BY venue
