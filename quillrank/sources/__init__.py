"""Readers for XML dumps, roster files and the stored bibliography tables."""
