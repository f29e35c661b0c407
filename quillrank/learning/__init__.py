"""Models trained on the bibliography, each evaluated on held-out data."""
