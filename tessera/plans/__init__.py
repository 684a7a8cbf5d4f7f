"""End-to-end jobs. Each public job is a function of ``(spark, source_dir)``.

``source_dir`` is a folder holding the source tables as parquet (see
``tessera.sources.tables.SOURCE_TABLES``). The DataFrame-level functions that the jobs
are built from take DataFrames, so they can be reused on any input.
"""
