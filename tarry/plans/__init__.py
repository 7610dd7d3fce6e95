"""Built-in jobs that run on a directory of input tables.

Every job takes `(spark, data_dir)` and returns a DataFrame. Jobs that write tables also accept an
`output_dir` for their table store, which defaults to a new directory under the session's shared
directory. The `*_sql` modules contain equivalent DuckDB queries, used as references in tests.
"""
