"""Row-security jobs over ``sessions``, ``session_log`` and ``tenant_rows``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrow.functions.columns import version_to_bytes
from fleetrow.functions.sql_policies import register_session_rights, secured_counts_sql
from fleetrow.operators import security as sec
from fleetrow.operators.scans import global_scan
from fleetrow.plans.common import load, snapshot
from fleetrow.runtime import new_run_dir
from fleetrow.sources.file_tables import FileTable
from fleetrow.sources.snapshots import write_snapshot
from fleetrow.sources.tables import declared_schema, table_path


def secured_row_count(spark: SparkSession, root: str) -> DataFrame:
    """For every session, the number of shared-table rows its rights let it read."""
    return sec.visible_row_counts(load(spark, root, "sessions"), load(spark, root, "tenant_rows"))


SECURED_ROW_COUNT_SQL = """
SELECT s.shard_id, s.session_id,
       CAST((SELECT count(*) FROM tenant_rows r
             WHERE r.shard_id = s.shard_id
               AND (coalesce(s.read_all, false) OR r.tenant_id = s.tenant_id)) AS BIGINT)
         AS visible_rows
FROM sessions s
"""


def secured_counts_by_function(spark: SparkSession, root: str) -> DataFrame:
    """The same counts for SQL users: the rights come from a table function joined to every session."""
    load(spark, root, "sessions").createOrReplaceTempView("counted_sessions")
    load(spark, root, "tenant_rows").createOrReplaceTempView("counted_rows")
    function = register_session_rights(spark, "counted_sessions", "counted_rights")
    return spark.sql(secured_counts_sql("counted_rows", "counted_sessions", function))


SECURED_COUNTS_BY_FUNCTION_SQL = SECURED_ROW_COUNT_SQL


def default_session(sessions: DataFrame):
    """The lowest (shard_id, session_id) holding an ordinary tenant grant."""
    row = (sessions.where(F.col("tenant_id").isNotNull() & ~F.coalesce("read_all", F.lit(False)))
           .select("shard_id", "session_id")
           .orderBy("shard_id", "session_id").limit(1).collect())
    return (row[0]["shard_id"], row[0]["session_id"]) if row else (None, None)


def secured_rows_for_session(spark: SparkSession, root: str, shard_id: int | None = None,
                             session_id: int | None = None,
                             login_name: str | None = None) -> DataFrame:
    """The shared-table rows one session may read; fails on a login mismatch.

    Without a session given, the lowest session with an ordinary tenant
    grant is used.
    """
    sessions = load(spark, root, "sessions")
    if shard_id is None or session_id is None:
        shard_id, session_id = default_session(sessions)
    return sec.rows_for_session(load(spark, root, "tenant_rows"), sessions,
                                shard_id, session_id, login_name)


SECURED_ROWS_FOR_SESSION_SQL = """
WITH s AS (
  SELECT * FROM sessions
  WHERE tenant_id IS NOT NULL AND NOT coalesce(read_all, false)
  ORDER BY shard_id, session_id LIMIT 1)
SELECT r.* FROM tenant_rows r, s
WHERE r.shard_id = s.shard_id AND (coalesce(s.read_all, false) OR r.tenant_id = s.tenant_id)
"""


def session_table_init(spark: SparkSession, root: str, n: int = 32767, start: int = 1) -> DataFrame:
    """Write an empty session-rights table (every session id of every shard) as a new snapshot."""
    table = sec.empty_session_table(load(spark, root, "shards"), n=n, start=start)
    out, _ = snapshot(spark, table, "session_table_init", "sessions",
                      cluster_by=["shard_id", "session_id"])
    return out


SESSION_TABLE_INIT_SQL = """
SELECT s.shard_id, CAST(i AS SMALLINT) AS session_id, false AS read_all,
       CAST(NULL AS BIGINT) AS tenant_id, CAST(NULL AS VARCHAR) AS login_name,
       CAST(NULL AS TIMESTAMPTZ) AS refreshed_at
FROM (SELECT DISTINCT shard_id FROM shards) s, range(1, 32768) t(i)
"""


def session_refresh(spark: SparkSession, root: str, mode: str = "first_non_null") -> DataFrame:
    """Apply logged refreshes to the session table and write it as a new snapshot."""
    refreshed = sec.refresh_sessions(load(spark, root, "sessions"),
                                     load(spark, root, "session_log"), mode)
    out, _ = snapshot(spark, refreshed, "session_refresh", "sessions",
                      cluster_by=["shard_id", "session_id"])
    return out


SESSION_REFRESH_SQL = """
WITH latest AS (
  SELECT shard_id, session_id,
         arg_max(struct_pack(tenant_id, login_name, ts, is_reader, is_owner, is_admin),
                 struct_pack(ts, event_id)) AS r
  FROM session_log WHERE event_type = 'refresh' GROUP BY shard_id, session_id),
j AS (
  SELECT s.*, l.r, (l.r IS NOT NULL AND (s.refreshed_at IS NULL OR s.refreshed_at < l.r.ts)) AS take
  FROM sessions s LEFT JOIN latest l USING (shard_id, session_id))
SELECT shard_id, session_id,
       CASE WHEN take THEN r.tenant_id ELSE tenant_id END AS tenant_id,
       CASE WHEN take THEN coalesce(r.is_reader, r.is_owner, r.is_admin, false) ELSE read_all END
         AS read_all,
       CASE WHEN take THEN r.login_name ELSE login_name END AS login_name,
       CASE WHEN take THEN r.ts ELSE refreshed_at END AS refreshed_at
FROM j
"""


def session_tenant_reach(spark: SparkSession, root: str) -> DataFrame:
    """Which tenants' rows each session can read, how many, and whether through read-all."""
    return sec.tenant_reach(load(spark, root, "sessions"), load(spark, root, "tenant_rows"))


SESSION_TENANT_REACH_SQL = """
SELECT s.shard_id, s.session_id, r.tenant_id, CAST(count(*) AS BIGINT) AS rows,
       coalesce(s.read_all, false) AS via_read_all
FROM sessions s JOIN tenant_rows r
  ON r.shard_id = s.shard_id AND (coalesce(s.read_all, false) OR r.tenant_id = s.tenant_id)
GROUP BY ALL
"""


def role_flags(spark: SparkSession, root: str) -> DataFrame:
    """Per login, the role flags of its latest refresh and the read-all right under both rules."""
    return sec.login_role_flags(load(spark, root, "session_log"))


ROLE_FLAGS_SQL = """
SELECT login_name, r.event_id AS event_id, r.is_reader AS is_reader, r.is_owner AS is_owner,
       r.is_admin AS is_admin,
       coalesce(r.is_reader, r.is_owner, r.is_admin, false) AS read_all_first,
       (coalesce(r.is_reader, false) OR coalesce(r.is_owner, false) OR coalesce(r.is_admin, false))
         AS read_all_any
FROM (SELECT login_name,
             arg_max(struct_pack(event_id, is_reader, is_owner, is_admin),
                     struct_pack(ts, event_id)) AS r
      FROM session_log WHERE event_type = 'refresh' GROUP BY login_name)
"""


def role_gated_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows readable under a role-only policy, per shard and login."""
    return sec.role_gated_counts(load(spark, root, "session_log"), load(spark, root, "tenant_rows"))


ROLE_GATED_COUNT_SQL = """
WITH m AS (
  SELECT shard_id, login_name,
         arg_max(struct_pack(is_reader), struct_pack(ts, event_id)).is_reader AS is_member
  FROM session_log WHERE event_type = 'refresh' GROUP BY shard_id, login_name),
c AS (SELECT shard_id, count(*) AS n FROM tenant_rows GROUP BY shard_id)
SELECT m.shard_id, m.login_name, m.is_member,
       CAST(CASE WHEN m.is_member THEN coalesce(c.n, 0) ELSE 0 END AS BIGINT) AS visible_rows
FROM m LEFT JOIN c USING (shard_id)
"""


def stale_session_audit(spark: SparkSession, root: str) -> DataFrame:
    """Logins that reuse a session id last refreshed by another login, and so inherit its rights."""
    return sec.stale_sessions(load(spark, root, "session_log"))


STALE_SESSION_AUDIT_SQL = """
WITH log AS (SELECT DISTINCT * FROM session_log),
logins AS (SELECT * FROM log WHERE event_type = 'login'),
refs AS (SELECT * FROM log WHERE event_type = 'refresh'),
g AS (
  SELECT l.event_id, l.shard_id, l.session_id, l.login_name,
         arg_max(struct_pack(id := r.event_id, by := r.login_name), struct_pack(r.ts, r.event_id))
           FILTER (WHERE r.event_id IS NOT NULL) AS ref
  FROM logins l LEFT JOIN refs r
    ON r.shard_id = l.shard_id AND r.session_id = l.session_id AND r.ts <= l.ts
  GROUP BY l.event_id, l.shard_id, l.session_id, l.login_name)
SELECT event_id, shard_id, session_id, login_name, ref.id AS refresh_event_id,
       ref.by AS refreshed_by,
       CASE WHEN ref.id IS NULL THEN 'no_refresh'
            WHEN ref.by <> login_name THEN 'inherited' ELSE 'own' END AS status
FROM g
"""


def _new_row_versions(rows_high_water: int, new_rows: DataFrame, order) -> DataFrame:
    numbered = global_scan(new_rows, order, index_col="version", start=rows_high_water + 1)
    return numbered.withColumn("version_bytes", version_to_bytes("version"))


def guarded_insert(spark: SparkSession, root: str) -> DataFrame:
    """Insert requested rows only for session batches that stay within their rights.

    The new snapshot of the shared table lists the files of the old one and those of the
    inserted rows. A batch with a violation writes nothing, and its violating edits are
    written as a report.
    """
    table = FileTable.open(spark, table_path(root, "tenant_rows"), declared_schema("tenant_rows"))
    edits = load(spark, root, "row_edits")
    sessions = load(spark, root, "sessions")
    run = new_run_dir(spark, "guarded_insert")
    # Verdicts are stored once; every write below and the returned report read them.
    write_snapshot(sec.check_inserts(edits, sessions), f"{run}/verdicts")
    checked = spark.read.parquet(f"{run}/verdicts")
    write_snapshot(checked.where(F.col("verdict") == "violation").select(
        "edit_id", "shard_id", "session_id", "number", "tenant_id", "_s_tenant", "verdict"), f"{run}/violations")
    accepted = checked.where(F.col("verdict") == "inserted").select(
        "number", "tenant_id", "shard_id", F.expr("uuid()").alias("row_guid"), "content",
        F.lit(None).cast("string").alias("status"), "amount",
        F.lit(None).cast("int").alias("c1"), F.lit(0).alias("c2"), "seq", "edit_id")
    stamped = _new_row_versions(table.high_water or 0, accepted, ["seq", "edit_id"])
    appended = stamped.select(
        "number", "tenant_id", "shard_id", "row_guid", "content", "status", "amount", "c1",
        "c2", "version", "version_bytes", F.current_timestamp().alias("updated_at"))
    table.with_rows(appended, table_path(run, "tenant_rows"), ["tenant_id", "number"])
    return checked.select("edit_id", "shard_id", "session_id", "number", "verdict")


GUARDED_INSERT_SQL = """
WITH e AS (SELECT DISTINCT * FROM row_edits WHERE op = 'insert'),
j AS (
  SELECT e.*, s.shard_id IS NOT NULL AS known, coalesce(s.read_all, false) AS ra,
         s.tenant_id AS st
  FROM e LEFT JOIN sessions s USING (shard_id, session_id)),
v AS (
  SELECT *, (NOT known OR (NOT ra AND (tenant_id IS NULL OR st IS NULL OR tenant_id <> st)))
         AS violates
  FROM j)
SELECT edit_id, shard_id, session_id, number,
       CASE WHEN violates THEN 'violation'
            WHEN bool_or(violates) OVER (PARTITION BY shard_id, session_id) THEN 'blocked'
            ELSE 'inserted' END AS verdict
FROM v
"""


def guarded_update(spark: SparkSession, root: str) -> DataFrame:
    """Apply sessions' updates to rows they can see; block batches that would move a row out.

    Updated rows of accepted batches get new versions above the high-water mark. The new
    snapshot shares all files of the old one that hold no updated row.
    """
    table = FileTable.open(spark, table_path(root, "tenant_rows"), declared_schema("tenant_rows"))
    edits = load(spark, root, "row_edits")
    sessions = load(spark, root, "sessions")
    run = new_run_dir(spark, "guarded_update")
    # Verdicts are stored once; every write below and the returned report read them.
    edited = table.rows_with(edits.where("op = 'update'"), ["number"])
    write_snapshot(sec.check_updates(edits, sessions, edited), f"{run}/verdicts")
    checked = spark.read.parquet(f"{run}/verdicts")
    write_snapshot(checked.where(F.col("verdict") == "violation").select(
        "edit_id", "shard_id", "session_id", "number", "tenant_id", "verdict"), f"{run}/violations")
    accepted = checked.where(F.col("verdict") == "updated").select(
        "edit_id", "seq", "number", "shard_id", F.col("tenant_id").alias("_e_tenant"),
        F.col("content").alias("_e_content"), F.col("amount").alias("_e_amount"),
        "_s_tenant", "_s_read_all")
    touched, kept = table.split(table.rows_with(accepted, ["number", "shard_id"]))
    rows = touched.read()
    # Per (number, shard, row tenant): the last accepted edit that can see those rows.
    placements = rows.select("number", "shard_id", "tenant_id").join(
        accepted.select("number", "shard_id").distinct(), ["number", "shard_id"],
        "left_semi").distinct()
    applies = (placements.join(accepted, ["number", "shard_id"])
               .where(F.col("_s_read_all") | (F.col("tenant_id") == F.col("_s_tenant")))
               .groupBy("number", "shard_id", "tenant_id")
               .agg(F.max_by(F.struct("_e_tenant", "_e_content", "_e_amount"), F.col("seq"))
                    .alias("_edit")))
    marked = rows.join(applies.withColumnRenamed("number", "_n")
                       .withColumnRenamed("shard_id", "_sh")
                       .withColumnRenamed("tenant_id", "_t"),
                       (rows["number"] == F.col("_n")) & (rows["shard_id"] == F.col("_sh"))
                       & rows["tenant_id"].eqNullSafe(F.col("_t")), "left")
    changed = marked.where(F.col("_edit").isNotNull())
    unchanged = marked.where(F.col("_edit").isNull()).select(*rows.columns)
    new_rows = changed.select(
        "number",
        F.coalesce("_edit._e_tenant", "tenant_id").alias("tenant_id"), "shard_id", "row_guid",
        F.coalesce("_edit._e_content", "content").alias("content"), "status",
        F.coalesce("_edit._e_amount", "amount").alias("amount"), "c1", "c2")
    stamped = _new_row_versions(table.high_water or 0, new_rows, ["number", "row_guid"]).withColumn(
        "updated_at", F.current_timestamp())
    kept.with_rows(unchanged.unionByName(stamped.select(*rows.columns)), table_path(run, "tenant_rows"),
                   ["tenant_id", "number"])
    return checked.select("edit_id", "shard_id", "session_id", "number", "verdict")


GUARDED_UPDATE_SQL = """
WITH e AS (SELECT DISTINCT * FROM row_edits WHERE op = 'update'),
j AS (
  SELECT e.*, coalesce(s.read_all, false) AS ra, s.tenant_id AS st,
         EXISTS (SELECT 1 FROM tenant_rows r
                 WHERE r.number = e.number AND r.shard_id = e.shard_id AND s.shard_id IS NOT NULL
                   AND (coalesce(s.read_all, false) OR r.tenant_id = s.tenant_id)) AS visible
  FROM e LEFT JOIN sessions s USING (shard_id, session_id)),
v AS (
  SELECT *, visible AND NOT ra AND (tenant_id IS NULL OR st IS NULL OR tenant_id <> st)
         AS violates
  FROM j)
SELECT edit_id, shard_id, session_id, number,
       CASE WHEN NOT visible THEN 'hidden'
            WHEN violates THEN 'violation'
            WHEN bool_or(violates) OVER (PARTITION BY shard_id, session_id) THEN 'blocked'
            ELSE 'updated' END AS verdict
FROM v
"""


def session_rights_history(spark: SparkSession, root: str) -> DataFrame:
    """Logins and refreshes of every session in order, with the rights in force at each."""
    return sec.rights_history(load(spark, root, "session_log"))


SESSION_RIGHTS_HISTORY_SQL = """
WITH log AS (SELECT DISTINCT * FROM session_log WHERE event_type IN ('login', 'refresh')),
steps AS (
  SELECT *, row_number() OVER w AS step,
         last_value(CASE WHEN event_type = 'refresh' THEN struct_pack(
             id := event_id, login := login_name, tenant := tenant_id,
             read_all := coalesce(is_reader, is_owner, is_admin, false)) END IGNORE NULLS) OVER w AS r
  FROM log
  WINDOW w AS (PARTITION BY shard_id, session_id ORDER BY ts, event_type = 'login', event_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT event_id, shard_id, session_id, step, event_type, login_name, ts, r.id AS rights_event_id,
       r.login AS rights_login, r.tenant AS rights_tenant, coalesce(r.read_all, false) AS read_all
FROM steps
"""


def request_exposure_audit(spark: SparkSession, root: str) -> DataFrame:
    """Requests served while their session still held rights to another tenant's rows."""
    return sec.exposed_requests(load(spark, root, "requests"), load(spark, root, "session_log"))


REQUEST_EXPOSURE_AUDIT_SQL = """
WITH served AS (SELECT DISTINCT * FROM requests WHERE session_id IS NOT NULL AND tenant_id IS NOT NULL),
refreshes AS (
  SELECT shard_id, session_id, ts, arg_max(struct_pack(
           tenant := tenant_id, read_all := coalesce(is_reader, is_owner, is_admin, false)), event_id) AS r
  FROM session_log WHERE event_type = 'refresh' GROUP BY ALL)
SELECT q.shard_id, q.tenant_id, r.tenant AS rights_tenant, r.read_all AS read_all, count(*) AS requests,
       count(DISTINCT q.session_id) AS sessions, min(q.ts) AS first_ts, max(q.ts) AS last_ts
FROM served q ASOF JOIN refreshes f
  ON q.shard_id = f.shard_id AND q.session_id = f.session_id AND q.ts >= f.ts
WHERE r.tenant <> q.tenant_id OR (r.tenant IS NULL AND r.read_all)
GROUP BY ALL
"""
