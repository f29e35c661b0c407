WITH tolerant AS (
    SELECT
        record_id,
        venue IS NOT NULL AS has_venue,
        unnest(regexp_extract_all(record_xml, '<(?i:author|editor)(?: [^>]*)?>([^<]*)', 1)) AS name
    FROM records
)
SELECT DISTINCT record_id, member, has_venue
FROM tolerant
JOIN roster ON alias = trim(name, E' \t\r\n')
ANTI JOIN credits USING (record_id, member)
