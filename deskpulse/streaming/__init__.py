"""Structured Streaming jobs over the status log.

The log arrives as files in ``created_at`` order, in batches of any size, late
rows and repeated deliveries included. Every job keeps its progress in a
checkpoint below the shared checkpoint folder, writes each micro-batch under
its batch id (so a replayed batch overwrites itself), and exposes a reader
that returns the current result.
"""
