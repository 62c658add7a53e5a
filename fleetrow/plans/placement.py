"""Tenant placement jobs: erasure, residency, routing and rebalancing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetrow.operators import placement as pl
from fleetrow.operators.usage import distinct_requests
from fleetrow.plans.common import load
from fleetrow.runtime import new_run_dir
from fleetrow.sources.file_tables import FILE, FileTable
from fleetrow.sources.register import expire_snapshot, stored_snapshots
from fleetrow.sources.snapshots import write_snapshot
from fleetrow.sources.tables import declared_schema, table_path

ERASE_TABLES = ["tenants", "tenant_rows", "row_edits", "requests", "sessions"]


def erase_tenants(spark: SparkSession, root: str) -> DataFrame:
    """Remove erased tenants' rows from five tables; report rows removed and kept per table.

    New snapshots of all five tables are written, which rewrite only the files that hold
    erased rows; their folder can be the ``root`` of other jobs and of the next erasure. Older
    snapshots in the register that still hold rows of these tenants are expired. The given
    tables themselves stay as they are.
    """
    tables = {t: FileTable.open(spark, table_path(root, t), declared_schema(t)) for t in ERASE_TABLES}
    run = new_run_dir(spark, "erase_tenants")
    plan = pl.erase_plan({t: table.rows_and_files() for t, table in tables.items()})
    touched, kept, report = {}, {}, []
    for name, table in tables.items():
        plan[name].where("_erase").groupBy(FILE).count().write.parquet(f"{run}/erased/{name}")
        erased = spark.read.parquet(f"{run}/erased/{name}")
        touched[name], kept[name] = table.split(erased)
        removed = erased.agg(F.sum("count")).first()[0] or 0
        report.append((name, removed, table.count() - removed))
    # The touched files hold every row that decides what is erased.
    plan = pl.erase_plan({t: table.read() for t, table in touched.items()})
    for name in ERASE_TABLES:
        cluster = ["tenant_id", "number"] if name == "tenant_rows" else []
        kept[name].with_rows(plan[name].where("not _erase"), table_path(run, name), cluster)
    expire_tenants(spark, pl.erased_tenant_ids(touched["tenants"].read()))
    return spark.createDataFrame(report, "table_name string, rows_removed bigint, rows_kept bigint")


def expire_tenants(spark: SparkSession, tenants: DataFrame) -> list[str]:
    """Expire every stored snapshot in the register that holds rows of ``tenants``; return their paths.

    The search stops at a snapshot's first such row and reads only files whose tenant range fits.
    """
    expired = []
    for path in stored_snapshots(spark):
        held = FileTable.open(spark, path, StructType.fromDDL("tenant_id bigint")).rows_with(tenants, ["tenant_id"])
        if not held.isEmpty():
            expire_snapshot(spark, path, "holds rows of erased tenants")
            expired.append(path)
    return expired


ERASE_TENANTS_SQL = """
WITH e AS (SELECT DISTINCT tenant_id FROM tenants
           WHERE status = 'erasure_requested' AND tenant_id IS NOT NULL),
n AS (SELECT DISTINCT number FROM tenant_rows WHERE tenant_id IN (SELECT tenant_id FROM e))
SELECT 'tenants' AS table_name,
       count(*) FILTER (WHERE tenant_id IN (SELECT tenant_id FROM e)) AS rows_removed,
       count(*) FILTER (WHERE tenant_id IS NULL OR tenant_id NOT IN (SELECT tenant_id FROM e))
         AS rows_kept
FROM tenants
UNION ALL
SELECT 'tenant_rows', count(*) FILTER (WHERE tenant_id IN (SELECT tenant_id FROM e)),
       count(*) FILTER (WHERE tenant_id IS NULL OR tenant_id NOT IN (SELECT tenant_id FROM e))
FROM tenant_rows
UNION ALL
SELECT 'requests', count(*) FILTER (WHERE tenant_id IN (SELECT tenant_id FROM e)),
       count(*) FILTER (WHERE tenant_id IS NULL OR tenant_id NOT IN (SELECT tenant_id FROM e))
FROM requests
UNION ALL
SELECT 'sessions', count(*) FILTER (WHERE tenant_id IN (SELECT tenant_id FROM e)),
       count(*) FILTER (WHERE tenant_id IS NULL OR tenant_id NOT IN (SELECT tenant_id FROM e))
FROM sessions
UNION ALL
SELECT 'row_edits',
       count(*) FILTER (WHERE tenant_id IN (SELECT tenant_id FROM e)
                           OR number IN (SELECT number FROM n)),
       count(*) FILTER (WHERE NOT (coalesce(tenant_id IN (SELECT tenant_id FROM e), false)
                                   OR coalesce(number IN (SELECT number FROM n), false)))
FROM row_edits
"""


def residency_audit(spark: SparkSession, root: str) -> DataFrame:
    """Tenants with rows on shards outside their required jurisdiction."""
    return pl.residency_violations(load(spark, root, "tenants"), load(spark, root, "shards"),
                                   load(spark, root, "tenant_rows"))


RESIDENCY_AUDIT_SQL = """
WITH t AS (
  SELECT DISTINCT tenant_id, upper(regexp_replace(jurisdiction, '^\\s+|\\s+$', '', 'g')) AS j
  FROM tenants WHERE jurisdiction IS NOT NULL),
p AS (SELECT tenant_id, shard_id, count(*) AS rows FROM tenant_rows
      WHERE tenant_id IS NOT NULL GROUP BY ALL)
SELECT p.tenant_id, p.shard_id, t.j AS tenant_jurisdiction, s.jurisdiction AS shard_jurisdiction,
       p.rows
FROM p JOIN t USING (tenant_id) JOIN shards s USING (shard_id)
WHERE t.j <> s.jurisdiction
"""


def shard_route(spark: SparkSession, root: str) -> DataFrame:
    """Assign every row to its tenant's home shard; unmapped rows are set aside.

    Rows are routed and written once, partitioned by target shard with the unmapped ones in a
    partition of their own. The returned routes and the report of unmapped tenants read that copy.
    """
    routed = pl.route_rows(load(spark, root, "tenant_rows"), load(spark, root, "tenants"),
                           load(spark, root, "shards"))
    run = new_run_dir(spark, "shard_route")
    write_snapshot(routed, f"{run}/by_target_shard", partition_by=["target_shard"],
                   cluster_by=["target_shard", "tenant_id", "number"])
    routed = spark.read.schema(routed.schema).parquet(f"{run}/by_target_shard")
    write_snapshot(routed.where("target_shard is null").groupBy("tenant_id").agg(F.count("*").alias("rows")),
                   f"{run}/unmapped_tenants")
    return routed.select("number", "tenant_id", F.col("shard_id").alias("stored_shard"),
                         "target_shard", "moved")


SHARD_ROUTE_SQL = """
WITH h AS (SELECT DISTINCT tenant_id, home_shard FROM tenants
           WHERE home_shard IN (SELECT shard_id FROM shards))
SELECT r.number, r.tenant_id, r.shard_id AS stored_shard, h.home_shard AS target_shard,
       coalesce(h.home_shard IS NOT NULL AND h.home_shard <> r.shard_id, false) AS moved
FROM tenant_rows r LEFT JOIN h USING (tenant_id)
"""


def single_shard_audit(spark: SparkSession, root: str) -> DataFrame:
    """Tenants whose rows are spread over more than one shard."""
    return pl.multi_shard_tenants(load(spark, root, "tenant_rows"))


SINGLE_SHARD_AUDIT_SQL = """
SELECT tenant_id, list_sort(list(DISTINCT shard_id)) AS shard_ids, count(*) AS rows
FROM tenant_rows WHERE tenant_id IS NOT NULL
GROUP BY tenant_id HAVING count(DISTINCT shard_id) > 1
"""

DEFAULT_AS_OF = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def erasure_verification(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                         deadline_days: int = 30) -> DataFrame:
    """Tenants past their erasure deadline whose data remains, per table."""
    micros = int((as_of - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc))
                 / dt.timedelta(microseconds=1))
    overdue = pl.overdue_erasures(load(spark, root, "tenants"), micros, deadline_days)
    tables = {t: load(spark, root, t).select("tenant_id")
              for t in ("tenant_rows", "requests", "sessions", "session_log")}
    return pl.remaining_rows(overdue, tables)


ERASURE_VERIFICATION_SQL = """
WITH o AS (
  SELECT DISTINCT tenant_id FROM tenants
  WHERE status = 'erasure_requested' AND tenant_id IS NOT NULL
    AND erase_requested_at + INTERVAL 30 DAY <= TIMESTAMPTZ '2026-04-01 00:00:00+00')
SELECT tenant_id, 'tenant_rows' AS table_name, count(*) AS remaining_rows
FROM tenant_rows WHERE tenant_id IN (SELECT tenant_id FROM o) GROUP BY tenant_id
UNION ALL SELECT tenant_id, 'requests', count(*) FROM requests
WHERE tenant_id IN (SELECT tenant_id FROM o) GROUP BY tenant_id
UNION ALL SELECT tenant_id, 'sessions', count(*) FROM sessions
WHERE tenant_id IN (SELECT tenant_id FROM o) GROUP BY tenant_id
UNION ALL SELECT tenant_id, 'session_log', count(*) FROM session_log
WHERE tenant_id IN (SELECT tenant_id FROM o) GROUP BY tenant_id
"""


def residency_move_plan(spark: SparkSession, root: str) -> DataFrame:
    """Greedy, load-balancing moves of misplaced tenants to shards of their jurisdiction."""
    requests = distinct_requests(load(spark, root, "requests").where(
        F.col("tenant_id").isNotNull()), ["tenant_id", "units"])
    units = requests.groupBy("tenant_id").agg(F.sum("units").cast("long").alias("units"))
    return pl.move_plan(load(spark, root, "tenants"), load(spark, root, "shards"), units)


def compare_snapshots(champion: DataFrame, challenger: DataFrame, key: str = "number") -> DataFrame:
    """Numbers whose rows differ between two snapshots: added, removed or changed."""
    return pl.snapshot_differences(champion, challenger, key)


def erasure_snapshot_expiry(spark: SparkSession, root: str) -> DataFrame:
    """Stored snapshots that must expire because they hold rows of tenants erased since."""
    return pl.snapshots_to_expire(load(spark, root, "snapshots"), load(spark, root, "snapshot_rows"),
                                  load(spark, root, "erasures"))


ERASURE_SNAPSHOT_EXPIRY_SQL = """
SELECT s.snapshot_id, s.shard_id, s.written_at, count(DISTINCT r.tenant_id) AS erased_tenants,
       count(*) AS held_rows,
       min((SELECT min(e.erased_at) FROM erasures e
            WHERE e.tenant_id = r.tenant_id AND e.erased_at > s.written_at)) AS first_erased_at
FROM snapshots s JOIN snapshot_rows r USING (snapshot_id)
WHERE s.expired_at IS NULL
  AND EXISTS (SELECT 1 FROM erasures e WHERE e.tenant_id = r.tenant_id AND e.erased_at > s.written_at)
GROUP BY s.snapshot_id, s.shard_id, s.written_at
"""
