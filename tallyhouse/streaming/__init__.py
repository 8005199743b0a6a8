"""Structured Streaming jobs that incrementally update tables as files arrive.

Corrections may arrive months late, so no watermark could safely evict their state. State is
therefore kept in Parquet tables instead of the state store, and every micro-batch is merged
idempotently. Combined with the stream's checkpoint, which replays an unfinished batch, this gives
each job exactly-once semantics across restarts and executor loss.
"""
