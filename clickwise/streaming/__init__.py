"""Structured Streaming jobs over arriving raw JSON lines.

Lines arrive as files in a landing folder (any Parquet files with the raw-line
schema: file_name, line_no, arrived_at, line).  Every job keeps its progress in
a checkpoint folder, so it can be stopped at any point and restarted without
repeats or gaps; outputs written per micro-batch are idempotent for a replayed
batch id.
"""
