"""Structured Streaming jobs: CSV ingest, current-version upkeep and live alerts.

Every job is a file-stream source feeding ``foreachBatch``. The tables a
job maintains live in Parquet under a folder the caller names (on shared
storage), and every write is idempotent, so a micro-batch that is replayed
after a restart changes nothing; together with the stream's checkpoint no
row is lost or applied twice.
"""
