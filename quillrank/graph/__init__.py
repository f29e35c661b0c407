"""Member-venue graph and algorithms that remain exact with hub nodes and records with many authors."""
