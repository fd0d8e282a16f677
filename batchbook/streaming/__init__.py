"""Structured Streaming jobs that keep published tables up to date.

Each stream builder takes a streaming DataFrame and an output folder, and returns a writer that
only needs a trigger and ``start()``. None sets a watermark, because accounting results must
include late rows. Each stream also has a function that backfills it from a stored table.
"""
