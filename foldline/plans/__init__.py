"""Prebuilt queries and jobs, one package per domain.

Each takes a SparkSession and the directory of input tables, and returns a DataFrame. Those that write results
also take an ``output_dir``. A ``run_`` job uses the full training settings by default, and its ``quick_``
variant runs the same code on all rows with minimal training, for experimentation. Each package's ``sql`` module
holds DuckDB reference implementations of the exact queries, which the tests compare results against.
"""
