"""tessera: Spark jobs that turn raw development-finance extracts into feature tables.

The package is organised by role:

* ``functions``  - Column -> Column helpers (text, dates, amounts).
* ``operators``  - DataFrame -> DataFrame building blocks (lookups, reshaping,
  gap filling, profiling, statistics, ordering).
* ``sources``    - readers and writers: parquet source folders, CSV, JSON records,
  JDBC, and Parquet tables that a run replaces or updates in one step.
* ``plans``      - the end-to-end jobs, each a function of ``(spark, source_dir)``.
* ``streaming``  - Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
