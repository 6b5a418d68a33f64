"""Structured Streaming jobs that incrementally update stored tables as readings arrive.

Corrections can arrive arbitrarily late and must still be applied, so no watermark could close a
window and Spark's state store would grow without bound. These queries therefore keep their state
in a table partitioned by month, and each micro-batch rewrites only the affected partitions.

Each ``start_*`` function takes a streaming DataFrame and returns the running query. Checkpoints are
stored alongside the output, so restarting on the same directory resumes the query, and batch
replays are idempotent. Each ``stream_*`` job processes all available data and then stops.
"""
