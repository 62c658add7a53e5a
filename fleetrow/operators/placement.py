"""Where tenants' data lives: erasure, residency, shard routing and rebalancing.

Fact tables are skewed by tenant, so they are always aggregated (to one row
per tenant or per tenant and shard) before being joined to the tenant
directory, or joined to a narrow set of tenant ids. Spark broadcasts that set
while it is small; beyond that it splits skewed tenants of the shuffled join.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetrow.operators.scans import global_scan

MICROS_PER_DAY = 86_400_000_000


def normalised_jurisdiction(col: str = "jurisdiction"):
    """Jurisdiction code with white space at both ends removed and letters upper-cased."""
    return F.upper(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""))


def tenant_directory(tenants: DataFrame) -> DataFrame:
    """One row per tenant id (repeated rows are copies) with a normalised jurisdiction."""
    return tenants.dropDuplicates(["tenant_id"]).withColumn("jurisdiction",
                                                            normalised_jurisdiction())


def erased_tenant_ids(tenants: DataFrame) -> DataFrame:
    return tenants.where(F.col("status") == "erasure_requested") \
        .where(F.col("tenant_id").isNotNull()).select("tenant_id").distinct()


def mark_erased(df: DataFrame, erased: DataFrame) -> DataFrame:
    """Add ``_erase``: whether the row's tenant asked for erasure."""
    ids = erased.withColumn("_erase", F.lit(True))
    return df.join(ids, ["tenant_id"], "left") \
        .withColumn("_erase", F.coalesce("_erase", F.lit(False)))


def erase_plan(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Each table with an ``_erase`` flag per row.

    Removed: directory rows, shared-table rows, requests and sessions of
    erased tenants, and edits of erased tenants or of any removed row number.
    """
    erased = erased_tenant_ids(tables["tenants"])
    plan = {name: mark_erased(tables[name], erased)
            for name in ("tenants", "tenant_rows", "requests", "sessions")}
    numbers = plan["tenant_rows"].where("_erase").select("number").distinct() \
        .withColumn("_by_number", F.lit(True))
    edits = mark_erased(tables["row_edits"], erased).join(numbers, ["number"], "left")
    plan["row_edits"] = edits.withColumn(
        "_erase", F.col("_erase") | F.coalesce("_by_number", F.lit(False))).drop("_by_number")
    return plan


def residency_violations(tenants: DataFrame, shards: DataFrame, rows: DataFrame) -> DataFrame:
    """(tenant, shard) placements on shards outside the tenant's jurisdiction, with row counts."""
    placements = rows.where(F.col("tenant_id").isNotNull()) \
        .groupBy("tenant_id", "shard_id").agg(F.count(F.lit(1)).alias("rows"))
    t = tenant_directory(tenants).where(F.col("jurisdiction").isNotNull()) \
        .select("tenant_id", F.col("jurisdiction").alias("tenant_jurisdiction"))
    s = shards.select("shard_id", F.col("jurisdiction").alias("shard_jurisdiction"))
    j = placements.join(t, ["tenant_id"]).join(s, ["shard_id"])
    return j.where(F.col("tenant_jurisdiction") != F.col("shard_jurisdiction")).select(
        "tenant_id", "shard_id", "tenant_jurisdiction", "shard_jurisdiction",
        F.col("rows").cast("long"))


def route_rows(rows: DataFrame, tenants: DataFrame, shards: DataFrame) -> DataFrame:
    """Every row with its tenant's home shard as ``target_shard`` (null when unmapped)."""
    homes = tenants.dropDuplicates(["tenant_id"]).select("tenant_id", "home_shard")
    known = shards.select(F.col("shard_id").alias("home_shard")).distinct() \
        .withColumn("_known", F.lit(True))
    mapped = homes.join(known, ["home_shard"]) \
        .select("tenant_id", F.col("home_shard").alias("target_shard"))
    j = rows.join(mapped, ["tenant_id"], "left")
    moved = F.coalesce(F.col("target_shard").isNotNull()
                       & (F.col("target_shard") != F.col("shard_id")), F.lit(False))
    return j.withColumn("moved", moved)


def multi_shard_tenants(rows: DataFrame) -> DataFrame:
    """Tenants whose rows lie on more than one shard, with those shards and their row count."""
    g = rows.where(F.col("tenant_id").isNotNull()).groupBy("tenant_id").agg(
        F.array_sort(F.collect_set("shard_id")).alias("shard_ids"),
        F.count(F.lit(1)).alias("rows"))
    return g.where(F.size("shard_ids") > 1)


def overdue_erasures(tenants: DataFrame, as_of_micros: int, deadline_days: int) -> DataFrame:
    """Tenant ids whose erasure request is past its deadline at ``as_of``."""
    due = F.unix_micros("erase_requested_at") + F.lit(deadline_days * MICROS_PER_DAY)
    return tenants.where((F.col("status") == "erasure_requested")
                         & (due <= F.lit(as_of_micros))
                         & F.col("tenant_id").isNotNull()).select("tenant_id").distinct()


def remaining_rows(overdue: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Rows still held per (overdue tenant, table), counted after a broadcast semi join."""
    ids = overdue
    parts = []
    for name, df in tables.items():
        parts.append(df.join(ids, ["tenant_id"], "left_semi").groupBy("tenant_id")
                     .agg(F.count(F.lit(1)).alias("remaining_rows"))
                     .select("tenant_id", F.lit(name).alias("table_name"), "remaining_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


MOVE_SCHEMA = "tenant_id bigint, from_shard bigint, to_shard bigint, units bigint, step bigint"


def move_plan(tenants: DataFrame, shards: DataFrame, tenant_units: DataFrame) -> DataFrame:
    """Greedy moves of misplaced tenants to the least-loaded active shard of their jurisdiction.

    Tenants are taken in order of units (descending) then id; each moves to
    the active in-jurisdiction shard with the least current load (ties to
    the smallest id), and its units leave its old shard first.

    The order is global, but a jurisdiction's choices depend on other
    jurisdictions only through departures from its shards, and whether a
    tenant departs depends only on whether its own jurisdiction has an
    active shard, never on loads. So the global steps are numbered once (an
    ordered scan), departures are known up front, and each jurisdiction
    replays its own events in one pandas group.
    """
    directory = tenant_directory(tenants).join(tenant_units, ["tenant_id"], "left") \
        .withColumn("units", F.coalesce("units", F.lit(0)).cast("long"))
    s = shards.select("shard_id", F.col("jurisdiction").alias("shard_j"), "is_active")
    load = directory.where(F.col("home_shard").isNotNull()).groupBy("home_shard") \
        .agg(F.sum("units").alias("load")).withColumnRenamed("home_shard", "shard_id")
    homed = directory.join(s.withColumnRenamed("shard_id", "home_shard"), ["home_shard"])
    misplaced = homed.where(F.col("jurisdiction").isNotNull()
                            & (F.col("jurisdiction") != F.col("shard_j")))
    stepped = global_scan(misplaced.select("tenant_id", "home_shard", "jurisdiction", "units",
                                           "shard_j"),
                          [F.col("units").desc(), F.col("tenant_id").asc()], index_col="step")
    active = s.where(F.col("is_active"))
    targets = active.select(F.col("shard_j").alias("jurisdiction")).distinct() \
        .withColumn("_has_target", F.lit(True))
    stepped = stepped.join(targets, ["jurisdiction"], "left")
    cand = active.join(load, ["shard_id"], "left").select(
        F.col("shard_j").alias("jurisdiction"), F.lit("shard").alias("kind"), "shard_id",
        F.coalesce("load", F.lit(0)).cast("long").alias("units"),
        F.lit(None).cast("long").alias("step"), F.lit(None).cast("long").alias("tenant_id"),
        F.lit(None).cast("long").alias("from_shard"))
    departs = stepped.where(F.col("_has_target")).join(
        active.select(F.col("shard_id").alias("home_shard"), "shard_j"),
        ["home_shard", "shard_j"]).select(
        F.col("shard_j").alias("jurisdiction"), F.lit("depart").alias("kind"),
        F.col("home_shard").alias("shard_id"), "units", "step",
        F.lit(None).cast("long").alias("tenant_id"), F.lit(None).cast("long").alias("from_shard"))
    movers = stepped.select("jurisdiction", F.lit("tenant").alias("kind"),
                            F.lit(None).cast("long").alias("shard_id"), "units", "step",
                            "tenant_id", F.col("home_shard").alias("from_shard"))
    events = cand.unionByName(departs).unionByName(movers)
    def replay(pdf: pd.DataFrame) -> pd.DataFrame:
        """One jurisdiction's moves, replaying the global order of steps.

        Rows: kind 'shard' (candidate shard and its starting load), kind
        'depart' (a tenant homed on one of these shards leaving at a step)
        and kind 'tenant' (a misplaced tenant of this jurisdiction). Defined
        here so that it is shipped to the workers by value.
        """
        import heapq
        loads = {int(r.shard_id): int(r.units) for r in pdf[pdf.kind == "shard"].itertuples()}
        heap = [(load, sid) for sid, load in loads.items()]
        heapq.heapify(heap)
        events = pdf[pdf.kind != "shard"].sort_values("step")
        out = []
        for r in events.itertuples():
            units = int(r.units)
            if r.kind == "depart":
                sid = int(r.shard_id)
                if sid in loads:
                    loads[sid] -= units
                    heapq.heappush(heap, (loads[sid], sid))
                continue
            while heap and heap[0][0] != loads[heap[0][1]]:
                heapq.heappop(heap)
            to_shard = None
            if heap:
                _, to_shard = heapq.heappop(heap)
                loads[to_shard] += units
                heapq.heappush(heap, (loads[to_shard], to_shard))
            out.append((int(r.tenant_id), int(r.from_shard), to_shard, units, int(r.step)))
        return pd.DataFrame(out, columns=["tenant_id", "from_shard", "to_shard", "units",
                                          "step"]).astype({"to_shard": "Int64"})

    return events.groupBy("jurisdiction").applyInPandas(replay, MOVE_SCHEMA)


def snapshot_differences(champion: DataFrame, challenger: DataFrame, key: str = "number") -> DataFrame:
    """Keys whose multisets of whole rows differ between two snapshots (nulls equal nulls).

    Both sides are hash-partitioned on the key once; the per-row and
    per-key aggregates both reuse that partitioning, so this is one shuffle.
    """
    cols = champion.columns
    both = champion.select(*cols, F.lit(1).alias("_side")) \
        .unionByName(challenger.select(*cols, F.lit(2).alias("_side")))
    per_row = both.repartition(key).groupBy(*cols).agg(
        F.count_if(F.col("_side") == 1).alias("_a"), F.count_if(F.col("_side") == 2).alias("_b"))
    per_key = per_row.groupBy(key).agg(
        F.sum("_a").cast("long").alias("champion_rows"),
        F.sum("_b").cast("long").alias("challenger_rows"),
        F.max((F.col("_a") != F.col("_b")).cast("int")).alias("_differs"))
    change = (F.when(F.col("champion_rows") == 0, F.lit("added"))
              .when(F.col("challenger_rows") == 0, F.lit("removed"))
              .otherwise(F.lit("changed")))
    return per_key.where(F.col("_differs") == 1).select(
        key, change.alias("change"), "champion_rows", "challenger_rows")


def snapshots_to_expire(snapshots: DataFrame, snapshot_rows: DataFrame, erasures: DataFrame) -> DataFrame:
    """Stored snapshots that hold rows of tenants erased after the snapshot was written.

    Rows are counted per snapshot and tenant first, so a hot tenant costs one partial
    count per split and only these counts meet the erasures.
    """
    held = snapshot_rows.where(F.col("tenant_id").isNotNull()) \
        .groupBy("snapshot_id", "tenant_id").agg(F.count(F.lit(1)).alias("rows"))
    stored = snapshots.where(F.col("expired_at").isNull()).select("snapshot_id", "shard_id", "written_at")
    erased = erasures.where(F.col("erased_at").isNotNull()).select("tenant_id", "erased_at").distinct()
    per_tenant = held.join(stored, ["snapshot_id"]).join(erased, ["tenant_id"]) \
        .where(F.col("erased_at") > F.col("written_at")) \
        .groupBy("snapshot_id", "shard_id", "written_at", "tenant_id") \
        .agg(F.first("rows").alias("rows"), F.min("erased_at").alias("erased_at"))
    return per_tenant.groupBy("snapshot_id", "shard_id", "written_at").agg(
        F.count(F.lit(1)).alias("erased_tenants"), F.sum("rows").cast("long").alias("held_rows"),
        F.min("erased_at").alias("first_erased_at"))
