SELECT
    venue,
    pub_year,
    count(DISTINCT record_id) AS records,
    count(DISTINCT member) AS members,
    count(DISTINCT member) FILTER (pub_year = debut) AS newcomers,
    count(DISTINCT record_id) / sum(count(DISTINCT record_id)) OVER (PARTITION BY pub_year) AS share
FROM (SELECT *, min(pub_year) OVER (PARTITION BY venue, member) AS debut FROM kept WHERE pub_year IS NOT NULL)
GROUP BY venue, pub_year
