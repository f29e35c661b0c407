SELECT member, count(DISTINCT alias) AS aliases, count(DISTINCT record_id) AS records
FROM roster LEFT JOIN credits USING (member)
GROUP BY member
