"""Structured Streaming jobs over landed log files.

Each job reads newly landed files as a stream and handles every micro-batch
with ordinary DataFrame operators inside `foreachBatch`.  Everything a batch
writes is keyed by its batch id (or replaces whole partitions recomputed from
stored rows), so a batch replayed after a failure rewrites the same output:
the checkpoint plus idempotent writes give exactly-once results.
"""
