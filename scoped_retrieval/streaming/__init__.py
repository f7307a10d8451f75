"""Structured Streaming jobs.

Logs and change feeds can arrive days late and contain duplicates, and dropping a revocation would
leak data. By default there is no watermark: late rows are never dropped, and state is retained
indefinitely in RocksDB. Streams over the service logs accept ``max_lateness`` to bound their state.

All sinks are idempotent: they ignore replayed batches, so a restart never loses or duplicates data.
"""
