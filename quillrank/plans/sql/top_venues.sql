SELECT row_number() OVER (ORDER BY round(rank, 6) DESC, node)::int AS place, node AS venue, rank
FROM ranks
WHERE report = 'ranks_venues'
QUALIFY place <= 100
