"""Writers for rank reports, graph exports, quarantine directories and upserted tables."""
