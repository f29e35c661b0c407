SELECT report, node, rank FROM ranks
