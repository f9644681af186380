"""Incremental jobs over the raw shipment feed, built on Structured Streaming.

Both jobs read a landing folder of feed files as a file stream, keep their progress in a
checkpoint folder, and do their work in ``foreachBatch`` with outputs keyed by batch id, so a
replayed batch overwrites its own earlier output instead of adding to it: a restart at any point
neither loses nor repeats a row.
"""
