"""End-to-end queries over the landed tables, one function per query."""
