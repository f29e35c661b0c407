SELECT report, node, rank, 40 AS resumed_after FROM ranks
