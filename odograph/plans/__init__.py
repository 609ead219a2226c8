"""Job entry points. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write accept ``output_dir``. If it is omitted, they use a new directory under
``spark.checkpoint.dir``; otherwise they append to, or resume from, the existing tables. Jobs never
delete anything there: replaced data is moved to ``_retired``. Jobs that append to a table accept
``load``, an idempotency key that ensures each load is applied at most once.

Each module has a ``_sql`` counterpart with equivalent DuckDB reference queries, used in tests.
"""
