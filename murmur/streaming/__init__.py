"""Structured Streaming jobs built from the batch operators.

Every job takes a streaming DataFrame (files, a Parquet log or Kafka) plus a
checkpoint location, so a restart resumes where it stopped.  Writes that
must be replay-safe go through ``foreachBatch`` and overwrite the output
partition keyed by window or batch, so re-running a micro-batch changes
nothing.
"""
