"""Jobs: each binds operators to the fleet's tables under a root folder.

Every job is a function ``(spark, root, **params) -> DataFrame`` reading
``<root>/<table>.parquet``. Jobs that the specification says must write a
snapshot do so under the session's shared working folder and return what
they wrote, read back. Where a job's result can be stated in SQL, a
``*_SQL`` constant beside it holds that statement (DuckDB dialect, tables
as views under their own names); the tests compare the two.
"""
