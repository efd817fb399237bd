"""Data profiling across multiple tables."""
