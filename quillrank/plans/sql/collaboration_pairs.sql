SELECT
    src AS member_a,
    dst AS member_b,
    count(*) AS records,
    sum(1 / partners) AS strength,
    min(pub_year) AS first_year,
    max(pub_year) AS last_year
FROM (SELECT *, count(*) OVER (PARTITION BY record_id, src) AS partners FROM joint_work)
WHERE src < dst
GROUP BY src, dst
