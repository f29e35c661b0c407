-- Chains are followed backwards from the names at which they end, which never enters a loop.
WITH RECURSIVE chains (alias, final_name, hops) AS (
    SELECT member, member, 0 FROM members WHERE member NOT IN (SELECT alias FROM roster WHERE alias <> member)
    UNION ALL
    SELECT roster.alias, final_name, hops + 1
    FROM chains JOIN roster ON member = chains.alias AND member <> roster.alias
)
SELECT alias, final_name, hops FROM roster LEFT JOIN chains USING (alias)
