"""Test tables and a pure-Python reference implementation that shares no code with the library."""
