"""Named queries. Each takes a SparkSession and a directory of input tables, and returns one DataFrame.

Queries only connect input tables to operators and jobs. Any writes go to a new store under
``spark.checkpoint.dir``, so the input directory is never modified. Each query module has a matching ``*_sql``
module with independent DuckDB reference implementations used by the tests.
"""
