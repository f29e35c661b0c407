SELECT record_id, member, count(*)::int AS mentions, min(name_no) AS first_name_no, arg_min(name, name_no) AS spelling
FROM mentions JOIN roster ON name = alias
GROUP BY record_id, member
