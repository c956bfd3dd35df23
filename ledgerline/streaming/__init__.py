"""Structured Streaming jobs over raw landing lines arriving as Parquet files.

Each job reads a landing folder as a stream, keeps its progress (offsets
and operator state) in a checkpoint folder, and writes through a sink that
is exactly-once across restarts: Spark's file sink, or a ``foreachBatch``
write that is idempotent per batch id.  ``run_*`` helpers process all
files present (``availableNow``) and stop, so a scheduler can run them
repeatedly; each run resumes where the last one ended.
"""
