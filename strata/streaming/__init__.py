"""Incremental jobs: Structured Streaming over arriving files, and refreshes
of stored tables that recompute only what changed.

Every job keeps its progress in a checkpoint folder and writes through
idempotent merges (see :mod:`strata.streaming.store`), so a batch replayed
after a failure or restart changes nothing it already changed.
"""
