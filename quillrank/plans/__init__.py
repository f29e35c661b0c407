"""Predefined queries over a directory of bibliography tables.

Every query takes ``(spark, sf_dir)`` and returns a DataFrame. Queries that write files also take
an ``output`` directory, which defaults to a new one under the session's checkpoint directory.
"""
