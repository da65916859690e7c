"""Structured Streaming jobs.

Rows can arrive days late and must still be counted, so no watermark would let Spark evict its state.
Instead, the stored table holds the state: each micro-batch is merged into the partitions it affects.

A job processes all available files, `files_per_batch` at a time, and then stops; with `poll_seconds`
it keeps running. When restarted with the same `output_dir`, it resumes where it left off.
"""
