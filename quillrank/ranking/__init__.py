"""PageRank and related link analysis algorithms."""
