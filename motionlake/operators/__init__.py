"""Relational operators: readings, window metrics, serving, ingest, quality."""
