"""Structured Streaming jobs that update tables incrementally.

Each ``start_`` function takes a streaming DataFrame and an output directory, and returns the running query.
Restarting with the same directory resumes without losing or duplicating rows. Each ``replay_`` function
backfills a stored table through the corresponding job in several micro-batches and returns the final result.
"""
