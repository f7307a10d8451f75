"""Persistent search indexes built from the chunk table."""
