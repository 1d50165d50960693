"""Structured Streaming jobs: the same operators as the batch jobs, run per micro-batch.

Sinks are Parquet folders with a checkpoint each.  Micro-batch sinks written from
``foreachBatch`` are idempotent: either they are chosen again on read (a replayed
batch only repeats identical rows) or they overwrite the partition of their own
batch id, so a batch replayed after a failure replaces its first attempt.
"""
