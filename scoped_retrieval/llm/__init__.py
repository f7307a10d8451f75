"""Corpus preparation for language model training: filter, deduplicate, tokenize, pack and shard.

Nothing else in the library depends on this subpackage. Operators that add columns overwrite any
existing columns with the same names and preserve all others.
"""
