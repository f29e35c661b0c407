SELECT
    date_trunc('week', harvested_at)::date AS week_start,
    venue,
    count(*) AS records,
    count(credited.record_id) AS member_records
FROM records LEFT JOIN (SELECT DISTINCT record_id FROM credits) AS credited USING (record_id)
WHERE harvested_at IS NOT NULL AND venue IS NOT NULL
GROUP BY week_start, venue
