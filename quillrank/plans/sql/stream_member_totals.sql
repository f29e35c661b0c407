SELECT member, count(*) AS records, count(DISTINCT venue) AS venues
FROM version_credits
WHERE side = 'after'
GROUP BY member
