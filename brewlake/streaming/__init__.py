"""Structured Streaming versions of the ingest and silver jobs.

Streams read new Parquet files from a landing folder as they appear, keep
their progress and state in a checkpoint folder on shared storage, and write
through sinks that make a restarted micro-batch replace, not repeat, its
output. Run with ``available_now=True`` they process everything present and
stop, which suits scheduled batch runs.
"""
