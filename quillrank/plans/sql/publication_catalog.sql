WITH tagged AS (
    SELECT
        *,
        regexp_extract(
            record_xml, '^<(article|inproceedings|proceedings|book|incollection|phdthesis|mastersthesis) ', 1
        ) AS tag
    FROM records
)
SELECT
    record_key, record_id, tag, mdate, pub_year, title, venue, names,
    count(*) OVER (PARTITION BY record_key) AS versions
FROM tagged
WHERE tag <> '' AND ends_with(record_xml, '</' || tag || '>') AND record_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY mdate DESC NULLS LAST, record_id DESC) = 1
