SELECT
    department,
    count(*) AS members,
    count(rank) AS ranked_members,
    coalesce(sum(rank), 0) AS total_rank,
    first(node ORDER BY round(rank, 6) DESC NULLS LAST, node) AS top_member
FROM affiliations LEFT JOIN ranks ON node = member
GROUP BY department
