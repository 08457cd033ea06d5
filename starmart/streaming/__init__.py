"""Streaming loads that ingest files from a landing directory.

State is kept in warehouse tables rather than a state store, so it can grow with the data and late
rows are never dropped. Every micro-batch is idempotent, which together with Spark's checkpointing
gives exactly-once results across restarts.
"""
