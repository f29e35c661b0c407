WITH spellings AS (
    SELECT
        venue,
        count(*) AS records,
        lower(regexp_replace(regexp_replace(venue, '&#?[A-Za-z0-9]+;', '', 'g'), '[^A-Za-z0-9]', '', 'g')) AS folded
    FROM records
    GROUP BY venue
)
SELECT venue, first_value(venue) OVER (PARTITION BY folded ORDER BY records DESC, venue) AS preferred, records
FROM spellings
WHERE folded <> ''
QUALIFY count(*) OVER (PARTITION BY folded) > 1
