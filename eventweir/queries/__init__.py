"""Predefined queries and job runs. Each takes a session and a data directory and returns a DataFrame.

The directory is either a warehouse or contains one `<table>.parquet` per table, and is never modified. Queries that
run a job do so in a new warehouse under `spark.checkpoint.dir`, which registers the tables it needs.
Queries that write files accept a new `output_dir`, and default to the same scratch space.
Dates are keyword arguments; their defaults assume an export taken at `workspace.EXPORT_TIME`.

Each module has a companion `<module>_sql` with the DuckDB reference SQL that tests use for expected results.
"""
