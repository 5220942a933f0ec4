"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

Queries that also take ``output_dir`` write a report's auxiliary tables, or a job's datasets and
checkpoints, to that directory. If it is omitted, they use a scratch directory that lasts for the
lifetime of the Spark application.

``sql/<query>.sql`` holds a query's DuckDB reference SQL, which the tests compare results against.
"""
