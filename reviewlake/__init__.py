"""reviewlake: product-review ingestion and analytics on Spark DataFrames.

The package is organised by role:

* ``functions`` -- Column expressions shared by every job (number parsing, UTC dates,
  rounding, white-space normalisation).
* ``sources`` -- readers for landed files (JSON lines, CSV, JSON documents, XML, Parquet)
  and for the stored tables.
* ``operators`` -- DataFrame -> DataFrame transforms: analytics, cleaning, validation,
  deduplication and run-log monitoring.
* ``plans`` -- end-to-end batch jobs that read, transform and write tables.
* ``streaming`` -- the same jobs on Structured Streaming.
* ``jobs`` -- one entry point per named job, taking ``(spark, tables_dir)``.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
