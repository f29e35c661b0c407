SELECT series_key, outcome, count(*) AS records
FROM (
    SELECT
        series_key,
        CASE
            WHEN record_id NOT IN (SELECT record_id FROM credits) THEN 'no_member'
            WHEN venue IS NULL THEN 'no_venue'
            ELSE 'kept'
        END AS outcome
    FROM records
)
GROUP BY series_key, outcome
