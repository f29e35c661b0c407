WITH judged AS (
    SELECT
        line.line_id,
        line.department,
        CASE
            WHEN line.alias IS NULL THEN 'malformed'
            WHEN winner.member <> line.member THEN 'overridden'
            WHEN line.line_id > min(line.line_id) OVER (PARTITION BY line.department, line.alias, line.member)
                THEN 'repeat'
            WHEN own.member IS DISTINCT FROM line.member THEN 'primary_not_own_alias'
        END AS problem,
        line.alias,
        line.member AS primary_name
    FROM lines AS line
    LEFT JOIN roster AS winner ON winner.alias = line.alias
    LEFT JOIN roster AS own ON own.alias = line.member
)
SELECT * FROM judged WHERE problem IS NOT NULL
