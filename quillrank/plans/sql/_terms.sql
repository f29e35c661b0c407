-- The terms that the statements share. Each statement is appended to this list of definitions.
-- In the patterns, [^\n\r\x85\p{Zl}\p{Zp}] is any character but a line break.
WITH RECURSIVE
lines AS (
    SELECT line_id, department, nullif(sides.alias, '') AS alias, nullif(sides.member, '') AS member
    FROM (
        SELECT
            *,
            regexp_extract(
                line_text,
                '([\pL\p{Nd}_](?:[^\n\r\x85\p{Zl}\p{Zp}]*[\pL\p{Nd}_])?\p{Mn}*)[ \t-\r]*=[ \t-\r]*'
                    || '([\pL\p{Nd}_](?:[^\n\r\x85\p{Zl}\p{Zp}]*[\pL\p{Nd}_])?\p{Mn}*)',
                ['alias', 'member']
            ) AS sides
        FROM roster_lines
    )
),
roster AS (SELECT DISTINCT ON (alias) * FROM lines WHERE alias IS NOT NULL ORDER BY line_id DESC),
members AS (SELECT DISTINCT member FROM roster),
affiliations AS (SELECT DISTINCT member, department FROM lines SEMI JOIN members USING (member)),
deciding_changes AS (
    SELECT DISTINCT ON (record_key) *
    FROM record_changes
    WHERE record_key IS NOT NULL AND changed_at IS NOT NULL
        AND (change_kind = 'delete' OR change_kind = 'upsert' AND record_xml IS NOT NULL)
    ORDER BY changed_at DESC, change_id DESC
),
-- Delivered records and deciding upserts, with the fields of their text.
texts AS (
    SELECT
        * EXCLUDE (record_key, harvested_at),
        make_timestamp(epoch_us(harvested_at)) AS harvested_at,
        coalesce(record_key, regexp_extract_all(record_xml, '[ \t-\r]key="([^"]*)"', 1)[1]) AS record_key,
        try_cast(regexp_extract(record_xml, '[ \t-\r]mdate="([0-9]{4}-[0-9]{2}-[0-9]{2})"', 1) AS date) AS mdate,
        try_cast(regexp_extract(record_xml, '<year>([0-9]{4})</year>', 1) AS int) AS pub_year,
        regexp_extract_all(
            record_xml, '<(author|editor)[^\n\r\x85\p{Zl}\p{Zp}]*>([^\n\r\x85\p{Zl}\p{Zp}]*)</(author|editor)>', 2
        ) AS names,
        regexp_extract(
            record_xml,
            '<(journal|publisher|school|booktitle)>([^\n\r\x85\p{Zl}\p{Zp}]*)</(journal|publisher|school|booktitle)>',
            ['tag', 'name']
        ) AS outlet,
        nullif(outlet['tag'], '') AS venue_tag,
        CASE WHEN outlet['tag'] <> '' THEN outlet['name'] END AS venue,
        regexp_extract_all(record_xml, '<title>([^\n\r\x85\p{Zl}\p{Zp}]*)</title>', 1)[1] AS title,
        regexp_extract_all(record_xml, '<crossref>([^\n\r\x85\p{Zl}\p{Zp}]*)</crossref>', 1)[1] AS crossref
    FROM (
        SELECT DISTINCT * FROM publications
        UNION ALL BY NAME
        SELECT change_id, record_key, record_xml FROM deciding_changes WHERE change_kind = 'upsert'
    )
),
records AS (SELECT * FROM texts WHERE record_id IS NOT NULL),
mentions AS (
    SELECT record_id, venue, pub_year, generate_subscripts(names, 1)::int AS name_no, unnest(names) AS name
    FROM records
),
credits AS (SELECT DISTINCT record_id, venue, pub_year, member FROM mentions JOIN roster ON name = alias),
kept AS (SELECT * FROM credits WHERE venue IS NOT NULL),
joint_work AS (
    SELECT record_id, a.pub_year, a.member AS src, b.member AS dst
    FROM kept AS a JOIN kept AS b USING (record_id)
    WHERE a.member <> b.member
),
coauthors AS (SELECT DISTINCT src, dst FROM joint_work),
record_edges AS (SELECT record_id, src, dst FROM joint_work UNION SELECT record_id, member, venue FROM kept),
edges AS (SELECT src, dst, 1 / count(*) OVER (PARTITION BY src) AS share FROM record_edges GROUP BY src, dst),
nodes AS (
    SELECT node, if(node IN (SELECT alias FROM roster), 'ranks_faculty', 'ranks_venues') AS report
    FROM (SELECT src AS node FROM edges UNION SELECT dst FROM edges)
),
rounds (round_no, node, rank) AS (
    SELECT 0, node, 1::double FROM nodes
    UNION ALL
    SELECT round_no + 1, dst, 0.15 + 0.85 * sum(rank * share)
    FROM rounds JOIN edges ON node = src
    WHERE round_no < 100
    GROUP BY round_no, dst
),
ranks AS (SELECT report, node, rank FROM rounds JOIN nodes USING (node) WHERE round_no = 100),
base_versions AS (
    SELECT DISTINCT ON (record_key) *
    FROM records
    WHERE record_key IS NOT NULL
    ORDER BY mdate DESC NULLS LAST, record_id DESC
),
current_versions AS (
    SELECT * FROM base_versions ANTI JOIN deciding_changes USING (record_key)
    UNION ALL BY NAME
    SELECT * FROM texts WHERE change_id IS NOT NULL
),
version_credits AS (
    SELECT DISTINCT side, record_key, venue, member
    FROM (
        SELECT 'before' AS side, record_key, venue, unnest(names) AS alias FROM base_versions
        UNION ALL
        SELECT 'after', record_key, venue, unnest(names) FROM current_versions
    ) JOIN roster USING (alias)
)
