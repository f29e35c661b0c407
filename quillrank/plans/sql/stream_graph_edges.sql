SELECT src, dst, count(*) AS records, min(harvested_at) AS first_seen, max(harvested_at) AS last_seen
FROM record_edges JOIN records USING (record_id)
GROUP BY src, dst
