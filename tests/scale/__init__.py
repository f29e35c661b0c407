"""Scalability tests that bound shuffle volume, intermediate table size and task size. All data is synthetic."""
