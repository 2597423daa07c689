"""Structured Streaming jobs: ingest, running daily sales, run monitor, skew watch.

Every query keeps its progress in a checkpoint folder, so a stop and restart
resumes where it left off. Sinks are either Spark's file sink (exactly-once
through its metadata log) or ``foreachBatch`` writers that are idempotent per
batch id, so a batch replayed after a failure rewrites the same output.
"""
