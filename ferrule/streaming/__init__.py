"""Structured Streaming forms of the ingest and scoring jobs.

Each stream reads a Parquet folder (or file) as new files arrive, keeps its
progress in a checkpoint folder, and writes through ``foreachBatch`` into one
output partition per batch id with dynamic partition overwrite: a batch that
is replayed after a failure overwrites its own partition instead of adding
rows twice. Repeated deliveries are dropped by streaming ``dropDuplicates``,
whose state is restored from the checkpoint on restart.
"""
