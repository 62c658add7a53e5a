"""Row security for SQL users: a temporary table function over the session table.

``register_session_rights`` defines ``session_rights(shard, session)``,
which returns that session's tenant and read-all right (at most one row,
since session keys are unique). SQL queries apply it with ``EXISTS``::

    SELECT count(*) FROM tenant_rows r
    WHERE r.shard_id = 3 AND EXISTS (
      SELECT 1 FROM session_rights(r.shard_id, CAST(17 AS SMALLINT)) p
      WHERE p.read_all OR p.tenant_id = r.tenant_id)

Spark inlines the function and turns the ``EXISTS`` into a semi join. With
the session given as a literal, the function's side holds at most one row
and is broadcast, and the shard filter reaches the Parquet scan. For many sessions
at once join the function with ``LATERAL``, as ``secured_counts_sql`` does: it
counts rows per tenant first, so that only equi-joins are left.

Like every job here, this is a transformation, not a storage boundary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def register_session_rights(spark: SparkSession, sessions: DataFrame | str = "sessions",
                            name: str = "session_rights") -> str:
    """Define the temporary SQL table function ``<name>(shard, session)``.

    ``sessions`` is a DataFrame (registered as a temporary view first) or
    the name of a table or view with ``shard_id``, ``session_id``,
    ``tenant_id`` and ``read_all``. A null read-all right counts as false.
    Returns the function name.
    """
    source = sessions
    if isinstance(sessions, DataFrame):
        source = f"{name}_source"
        sessions.createOrReplaceTempView(source)
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(p_shard BIGINT, p_session SMALLINT)
        RETURNS TABLE (tenant_id BIGINT, read_all BOOLEAN)
        RETURN SELECT tenant_id, coalesce(read_all, false) AS read_all
               FROM {source} WHERE shard_id = p_shard AND session_id = p_session""")
    return name


def secured_count_sql(table: str, shard_id: int, session_id: int,
                      function: str = "session_rights") -> str:
    """SQL counting the rows of ``table`` one session may read, through the table function."""
    return f"""
        SELECT count(*) AS visible_rows FROM {table} r
        WHERE r.shard_id = {int(shard_id)} AND EXISTS (
          SELECT 1 FROM {function}(r.shard_id, CAST({int(session_id)} AS SMALLINT)) p
          WHERE p.read_all OR p.tenant_id = r.tenant_id)"""


def secured_counts_sql(table: str, sessions: str, function: str = "session_rights") -> str:
    """SQL counting, for every row of ``sessions``, the rows of ``table`` that it may read."""
    return f"""
        WITH held AS (SELECT shard_id, tenant_id, count(*) AS n FROM {table} GROUP BY shard_id, tenant_id),
             shards AS (SELECT shard_id, sum(n) AS n FROM held GROUP BY shard_id)
        SELECT s.shard_id, s.session_id,
               coalesce(CASE WHEN p.read_all THEN shards.n ELSE held.n END, 0) AS visible_rows
        FROM {sessions} s
        JOIN LATERAL {function}(s.shard_id, s.session_id) p
        LEFT JOIN held ON held.shard_id = s.shard_id AND held.tenant_id = p.tenant_id
        LEFT JOIN shards ON shards.shard_id = s.shard_id"""
