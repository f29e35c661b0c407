"""Test each predefined query against a brute-force reference implementation."""
