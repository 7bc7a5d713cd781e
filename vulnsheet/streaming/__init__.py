"""Structured Streaming jobs over the landing tables.

Every job reads a landing table as a file stream, keeps its progress in a checkpoint folder and
writes each micro-batch through ``foreachBatch`` into ``<sink>/batch_id=<n>/`` with overwrite.
A micro-batch replayed after a stop therefore replaces its own output instead of adding to it,
which gives exactly-once results without a transactional table format.
"""
