"""Readers and writers for declared tables, CSV, file directories and job outputs."""
