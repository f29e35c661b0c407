WITH parents AS (
    SELECT record_key AS crossref, max(record_id) AS parent_record_id, arg_max(venue, record_id) AS venue
    FROM records
    WHERE venue IS NOT NULL
    GROUP BY record_key
)
SELECT record_id, crossref, parent_record_id, parents.venue
FROM records LEFT JOIN parents USING (crossref)
WHERE crossref IS NOT NULL AND records.venue IS NULL
