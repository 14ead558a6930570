"""Structured Streaming jobs: records, enriched rows, counts and current figures as rows land.

Every job reads its source as a file stream in landing order, keeps its
progress in a checkpoint folder (so a stop and restart neither loses nor
repeats input), and writes either through Spark's exactly-once file sink or
through ``foreachBatch`` into an append-only table whose batches become
visible only when committed (a replayed micro-batch is skipped).
"""
