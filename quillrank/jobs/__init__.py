"""Batch jobs that read inputs, run operators and write their results to an output directory."""
