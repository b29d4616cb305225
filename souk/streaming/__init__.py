"""Structured Streaming jobs over the status-change feed and arriving order lines.

Every job keeps its progress in a checkpoint folder, so it can stop and restart
without losing or doubly applying input; sinks are either Spark's file sink (exactly
once by its commit log) or idempotent upserts in ``foreachBatch``.
"""
