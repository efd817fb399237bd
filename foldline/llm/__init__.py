"""Corpus preparation for language model training: filtering, deduplication, mixing, counting and packing.

Operators expect a documents table with ``doc_id`` and ``text`` columns, so rename your columns first. Prebuilt
queries over a directory of tables are in ``queries``. Nothing else in the library imports this package.
"""
