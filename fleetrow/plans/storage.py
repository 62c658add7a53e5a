"""Storage and intake jobs: clustered layouts, covering copies, validated loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrow.operators import constraints as k
from fleetrow.plans.common import load
from fleetrow.runtime import new_run_dir
from fleetrow.sources.snapshots import committed, write_snapshot
from fleetrow.sources.tables import read_table

CLUSTER = ["tenant_id", "number"]


def clustered_write(spark: SparkSession, root: str, compression: str = "zstd",
                    out: str | None = None) -> DataFrame:
    """Store the shared table ranged and sorted by (tenant_id, number) with a chosen codec.

    Each file covers a narrow (tenant, number) range, so a tenant filter
    skips unrelated files and row groups by their statistics. Ranging on the
    full key splits a hot tenant across many files and tasks.
    """
    path = out or f"{new_run_dir(spark, 'clustered_write')}/tenant_rows"
    write_snapshot(load(spark, root, "tenant_rows"), path, cluster_by=CLUSTER,
                   compression=compression)
    return spark.read.parquet(path)


CLUSTERED_WRITE_SQL = "SELECT * FROM tenant_rows"


def covering_copy(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """A narrow copy of versioned rows, stored in (tenant_id, updated_at) order."""
    rows = load(spark, root, "tenant_rows").where(F.col("version").isNotNull()) \
        .select("tenant_id", "updated_at", "number", "version")
    path = out or f"{new_run_dir(spark, 'covering_copy')}/tenant_rows_by_time"
    write_snapshot(rows, path, cluster_by=["tenant_id", "updated_at", "number"])
    return spark.read.parquet(path)


COVERING_COPY_SQL = """
SELECT tenant_id, updated_at, number, version FROM tenant_rows WHERE version IS NOT NULL
"""


def quarantine_rows(rows: DataFrame) -> DataFrame:
    """Distinct rows with the intake rules each breaks (empty array when clean).

    A number carried by two different rows breaks ``number_unique`` for all
    of them; the count of distinct rows per number is an aggregate joined back.
    """
    distinct = rows.distinct()
    per_number = distinct.groupBy("number").agg(F.count(F.lit(1)).alias("_copies"))
    j = distinct.join(per_number, ["number"])
    rules = [("content_max_length", F.length("content") <= 2000),
             ("content_not_null", F.col("content").isNotNull()),
             ("number_unique", F.col("_copies") == 1),
             ("tenant_not_null", F.col("tenant_id").isNotNull())]
    return j.withColumn("failed", k.failed_rules(rules)).drop("_copies")


def ingest_tenant_rows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the shared table under its declared schema, quarantine bad rows, write a clean snapshot.

    The read fails when the stored schema differs from the declared one.
    Quarantined rows go to their own folder with the broken rule names; the
    clean snapshot is clustered by (tenant_id, number). Given ``out``, a
    rerun after a finished run returns the same snapshot without rewriting.
    """
    out = out or new_run_dir(spark, "ingest_tenant_rows")
    clean_path = f"{out}/tenant_rows"
    if committed(spark, clean_path):
        return spark.read.parquet(clean_path)
    rows = read_table(spark, root, "tenant_rows", strict=True)
    checked_path = f"{out}/_checked"
    write_snapshot(quarantine_rows(rows), checked_path, mode="overwrite")
    checked = spark.read.parquet(checked_path)
    write_snapshot(checked.where(F.size("failed") > 0), f"{out}/quarantine", mode="overwrite")
    clean = checked.where(F.size("failed") == 0).drop("failed")
    write_snapshot(clean, clean_path, cluster_by=CLUSTER, mode="overwrite")
    return spark.read.parquet(clean_path)


INGEST_TENANT_ROWS_SQL = """
WITH d AS (SELECT DISTINCT * FROM tenant_rows),
n AS (SELECT number, count(*) AS c FROM d GROUP BY number)
SELECT d.* FROM d JOIN n USING (number)
WHERE n.c = 1 AND d.tenant_id IS NOT NULL AND d.content IS NOT NULL AND length(d.content) <= 2000
"""


def normalised_jurisdiction(col: str = "jurisdiction"):
    """Jurisdiction code with white space at both ends removed and letters upper-cased."""
    return F.upper(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""))


def tenant_directory(tenants: DataFrame, shards: DataFrame) -> DataFrame:
    """One row per tenant id, normalised jurisdiction, and whether its home shard exists."""
    t = tenants.dropDuplicates(["tenant_id"])
    known = shards.select(F.col("shard_id").alias("home_shard")).distinct() \
        .withColumn("_known", F.lit(True))
    j = t.join(known, ["home_shard"], "left")
    return j.select("tenant_id", "tenant_name", "home_shard",
                    F.coalesce("_known", F.lit(False)).alias("shard_known"),
                    normalised_jurisdiction().alias("jurisdiction"), "plan", "daily_quota",
                    "status", "created_at", "erase_requested_at")


def load_tenant_directory(spark: SparkSession, root: str) -> DataFrame:
    """Write the clean tenant directory as a new snapshot and a report of unknown home shards."""
    directory = tenant_directory(load(spark, root, "tenants"), load(spark, root, "shards"))
    run = new_run_dir(spark, "load_tenant_directory")
    write_snapshot(directory, f"{run}/tenants", cluster_by=["tenant_id"])
    out = spark.read.parquet(f"{run}/tenants")
    out.where(~F.col("shard_known")).select("tenant_id", "home_shard") \
        .write.parquet(f"{run}/unknown_home_shard")
    return out


LOAD_TENANT_DIRECTORY_SQL = """
SELECT t.tenant_id, t.tenant_name, t.home_shard,
       t.home_shard IS NOT NULL AND t.home_shard IN (SELECT shard_id FROM shards) AS shard_known,
       upper(regexp_replace(t.jurisdiction, '^\\s+|\\s+$', '', 'g')) AS jurisdiction,
       t.plan, t.daily_quota, t.status, t.created_at, t.erase_requested_at
FROM (SELECT DISTINCT * FROM tenants) t
"""


def edit_rules(edits: DataFrame) -> DataFrame:
    """Distinct edits with the names of the intake rules each breaks."""
    ed = edits.dropDuplicates(["edit_id"])
    inserts = ed.where(F.col("op") == "insert")
    first = inserts.groupBy("number").agg(F.min("seq").alias("_first_seq"))
    j = ed.join(first, ["number"], "left")
    op = F.col("op")
    rules = [
        ("content_max_length", F.col("content").isNull() | (F.length("content") <= 2000)),
        ("insert_new_number", (op != "insert") | (F.col("seq") <= F.col("_first_seq"))),
        ("op_known", op.isin("update", "insert", "delete")),
        ("tenant_present", ~op.isin("update", "insert") | F.col("tenant_id").isNotNull()),
        ("token_present", (op == "insert") | F.col("read_version").isNotNull()),
    ]
    return j.withColumn("failed", k.failed_rules(rules)).drop("_first_seq")


def validate_edits(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine edits that can never apply, naming every rule each breaks.

    Clean edits are written to their own folder for the apply job.
    """
    checked = edit_rules(load(spark, root, "row_edits"))
    run = new_run_dir(spark, "validate_edits")
    write_snapshot(checked, f"{run}/_checked")
    checked = spark.read.parquet(f"{run}/_checked")
    bad = checked.where(F.size("failed") > 0)
    write_snapshot(bad, f"{run}/quarantine")
    write_snapshot(checked.where(F.size("failed") == 0).drop("failed"), f"{run}/clean_edits")
    return bad.select("edit_id", "op", "number", "failed")


VALIDATE_EDITS_SQL = """
WITH e AS (SELECT DISTINCT * FROM row_edits),
f AS (SELECT number, min(seq) AS first_seq FROM e WHERE op = 'insert' GROUP BY number),
r AS (
  SELECT e.edit_id, e.op, e.number,
         list_filter([
           CASE WHEN e.content IS NOT NULL AND length(e.content) > 2000
                THEN 'content_max_length' END,
           CASE WHEN e.op = 'insert' AND e.seq > f.first_seq THEN 'insert_new_number' END,
           CASE WHEN e.op NOT IN ('update', 'insert', 'delete') THEN 'op_known' END,
           CASE WHEN e.op IN ('update', 'insert') AND e.tenant_id IS NULL
                THEN 'tenant_present' END,
           CASE WHEN e.op <> 'insert' AND e.read_version IS NULL THEN 'token_present' END],
           lambda x: x IS NOT NULL) AS failed
  FROM e LEFT JOIN f USING (number))
SELECT * FROM r WHERE len(failed) > 0
"""
