WITH tally AS (
    SELECT department, name, count(DISTINCT record_id) AS records
    FROM kept JOIN affiliations USING (member) JOIN mentions USING (record_id)
    WHERE name <> '' AND name NOT IN (SELECT alias FROM roster)
    GROUP BY department, name
)
SELECT department, row_number() OVER (PARTITION BY department ORDER BY records DESC, name)::int AS place, name, records
FROM tally
QUALIFY place <= 10
