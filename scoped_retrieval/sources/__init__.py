"""Readers and writers for the input tables, the chunk table, the indexes and JSON Lines."""
