"""tapline: a Spark-native medallion lake for a paged brewery directory.

Raw page responses and landed JSON lines become a bronze layer, typed and
partitioned detail (silver), and counts by type and location (gold). Every
step is a DataFrame transformation, so Catalyst plans it and the cluster
runs it; the driver only orchestrates.

Sub-packages:

* ``functions``  column expressions (JSON shape checks, coordinate parsing,
  text cleaning) that stay inside whole-stage code generation.
* ``sources``    readers for page responses, landed bronze lines and live
  paged APIs.
* ``operators``  DataFrame-to-DataFrame transformations: cleaning,
  aggregation, profiling, history, estimates and entity resolution.
* ``plans``      jobs that write, publish and query the lake layers.
* ``streaming``  Structured Streaming versions of the ingest jobs.
* ``entrypoints`` one function per report or job, taking a session and the
  folder that holds the source tables.
"""

__all__ = ["spec"]
