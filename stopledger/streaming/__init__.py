"""Structured Streaming versions of the ledger jobs.

Streams read Parquet files as they land in a folder, with a declared schema, and write with
a checkpoint in the shared folder, so a restarted query resumes where it stopped.  Queries
that only append use Spark's file sink, which commits each micro-batch exactly once.
Queries that update earlier results write each micro-batch's changes under its batch id;
a replayed batch overwrites its own folder, and readers keep the newest row per key.
"""
