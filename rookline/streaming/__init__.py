"""Structured Streaming jobs: poll capture, game ingest, change feed, sessions, model refresh.

Every job reads a response or landing folder as a file stream with an
explicit schema and does its work in ``foreachBatch``.  A micro-batch first
stages its rows under its batch id (a replayed batch overwrites its own
staging), then replaces what it touched: whole partitions with a dynamic
partition overwrite, or single games and players by newer rows beside the old.  Together with the stream checkpoint, a stop and
restart at any point yields the same final tables.
"""
