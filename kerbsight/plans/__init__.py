"""Named queries over a directory of input tables, grouped by domain.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that write tables use a new
location under ``spark.checkpoint.dir``; call the underlying job directly to choose the location. The ``.sql`` files
next to the queries are equivalent DuckDB implementations, and the tests compare the results of the two.
"""
