"""Rank people and publication venues by co-authorship using Spark DataFrames."""
