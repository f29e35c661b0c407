SELECT
    least(a.department, b.department) AS department_a,
    greatest(a.department, b.department) AS department_b,
    count(DISTINCT (src, dst)) AS pairs,
    count(DISTINCT record_id) AS records
FROM joint_work
JOIN affiliations AS a ON a.member = src
JOIN affiliations AS b ON b.member = dst
WHERE src < dst
GROUP BY department_a, department_b
