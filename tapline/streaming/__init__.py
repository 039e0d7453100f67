"""Structured Streaming versions of the ingest jobs.

Inputs arrive as files in a landing folder (landed bronze lines, or page
responses) and are read with Spark's file stream source. Every micro-batch
is handled in ``foreachBatch``:

* the batch's rows are stored under a folder named by the batch id, so a
  batch replayed after a restart overwrites its own output (exactly once);
* results are recomputed only for the keys the batch touched (a run date, a
  shard and run date, a fetch attempt) and stored as a new version of those
  keys; readers take each key's latest version.

The outcome depends only on which rows have arrived, never on their order:
a late landing of an older run date cannot overwrite a newer one.
"""
