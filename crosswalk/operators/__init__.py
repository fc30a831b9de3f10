"""Relational operators of the catalog jobs: checks, keyed merges, grouping, graphs."""
