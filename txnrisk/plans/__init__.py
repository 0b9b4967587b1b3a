"""End-to-end jobs over the tables in a data directory.

Each job takes `(spark, data_dir)` and returns a DataFrame. Jobs that write also take an `out_dir`, which defaults
to a new folder under the cluster's shared checkpoint directory. Rerunning with the same `out_dir` resumes or
overwrites the previous run. The `*_sql` modules provide equivalent DuckDB queries for the tests.
"""
