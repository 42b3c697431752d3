"""Structured Streaming jobs over the input tables.

Late data is always accepted, so no watermark can bound Spark's built-in streaming state. State is
kept in warehouse tables instead, and each micro-batch reads only the dates or keys it affects.
Batches are idempotent and can be replayed after an interruption at any point.
"""
