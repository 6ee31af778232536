"""Incremental updates to stored results using Structured Streaming.

Each function processes all available data and returns; calling it again with the same directory resumes from
the checkpoint. Writes are keyed by batch id and idempotent: a micro-batch replayed after a restart overwrites
its earlier output instead of being counted twice.
"""
