"""Structured Streaming jobs that incrementally update tables as files arrive.

Rows can arrive days late and must never be dropped, so no watermark can be used to evict state.
State is therefore stored in the output tables rather than in executor memory. Each micro-batch
reads the table snapshots that precede it and commits under its own batch ID, so replaying a batch
after a crash is idempotent.
"""
