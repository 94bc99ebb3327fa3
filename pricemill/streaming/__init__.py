"""Structured Streaming jobs.

No job sets an event-time watermark, because corrections must be applied however late they arrive.
All jobs write idempotently through ``foreachBatch``, so replaying a micro-batch is safe.
"""
