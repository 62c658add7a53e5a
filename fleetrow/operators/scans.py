"""Ordered scans that never funnel a table through one task.

A global row number or running total over a whole table is usually written
as a window with no PARTITION BY, which Spark runs in a single task. Here the
table is range-partitioned on the order keys instead (a hot key is split
across ranges because the order is total), each range is numbered and summed
locally, and the small per-range totals are turned into offsets.

Running totals within a group (per tenant and day, say) are split the same
way: ranges may cut a group, and those that continue one start from what the
earlier ranges held of it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetrow.runtime import new_run_dir
from fleetrow.sources.snapshots import write_snapshot

_PID = "_scan_pid"
_LOCAL = "_scan_local"


def _default_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _ranged(df: DataFrame, order: Sequence[Column | str], n: int) -> DataFrame:
    """Rows with their range and position in it, written once to the shared folder.

    Range bounds come from a sample, and two plans over the same rows may sample differently;
    all that follows reads the stored ranges instead.
    """
    ranged = (df.repartitionByRange(n, *order)
              .sortWithinPartitions(*order)
              .withColumn(_PID, F.spark_partition_id())
              .withColumn(_LOCAL, F.monotonically_increasing_id()
                          - F.shiftleft(F.col(_PID).cast("long"), 33)))
    path = write_snapshot(ranged, new_run_dir(df.sparkSession, "ordered_scan"))
    return df.sparkSession.read.schema(ranged.schema).parquet(path)


def global_scan(df: DataFrame, order: Sequence[Column | str], *, index_col: str | None = "row_no",
                start: int = 1, step: int = 1, sums: Sequence[str] = (),
                sum_suffix: str = "_running", num_partitions: int | None = None) -> DataFrame:
    """Number rows ``start, start + step, ...`` in ``order`` and add running sums.

    ``order`` must be a total order for the numbering to be fixed; ties get
    consecutive numbers in an arbitrary order among themselves. For each name
    in ``sums`` a column ``<name><sum_suffix>`` holds the sum over this row and
    every row before it. The result does not depend on how ``df`` was split.

    Within a range, rows arrive sorted, and ``monotonically_increasing_id``
    is the range index shifted left by 33 bits plus the row's position, so
    the position is a plain expression: no Python and no second shuffle.
    Running sums within a range use a window over the range id.
    """
    n = num_partitions or _default_partitions(df)
    sum_cols = list(sums)
    ranged = _ranged(df, order, n)
    local = ranged
    if sum_cols:
        within = (Window.partitionBy(_PID).orderBy(_LOCAL)
                  .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        local = ranged.select("*", *[F.sum(F.coalesce(F.col(c).cast("long"), F.lit(0)))
                                     .over(within).alias(c + "_local") for c in sum_cols])
    per_range = ranged.groupBy(_PID).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.sum(F.coalesce(F.col(c).cast("long"), F.lit(0))).alias("_t_" + c)
          for c in sum_cols])
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    # One row per range: the window and the broadcast are bounded by the
    # number of partitions, not by the data.
    offsets = per_range.select(
        _PID,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"),
        *[F.coalesce(F.sum("_t_" + c).over(before), F.lit(0)).alias("_off_" + c)
          for c in sum_cols])
    joined = local.join(F.broadcast(offsets), _PID)
    cols = [F.col(f.name) for f in df.schema.fields]
    if index_col:
        cols.append(((F.col("_off_n") + F.col(_LOCAL)) * F.lit(step) + F.lit(start))
                    .cast("long").alias(index_col))
    for c in sum_cols:
        cols.append((F.col("_off_" + c) + F.col(c + "_local")).cast("long")
                    .alias(c + sum_suffix))
    return joined.select(*cols)


def grouped_running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                        value: str, out: str, num_partitions: int | None = None) -> DataFrame:
    """Running sum of ``value`` within each ``keys`` group, in ``order``.

    Rows are ranged by group and order together, so a large group spans as many ranges as its
    share of the rows. Each range is summed by itself; only a group that began in an earlier
    range needs an offset, which makes one offset per range at most. ``keys`` and ``order``
    together must be a total order.
    """
    keys = list(keys)
    ranged = _ranged(df, [*keys, *order], num_partitions or _default_partitions(df))
    within = (Window.partitionBy(_PID, *keys).orderBy(_LOCAL)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    before = Window.partitionBy(*keys).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy(_PID, *keys).agg(F.sum(value).alias("_sum"))
               .withColumn("_offset", F.sum("_sum").over(before)).where("_offset is not null").drop("_sum"))
    return (ranged.withColumn(out, F.sum(value).over(within)).join(offsets, [_PID, *keys], "left")
            .select(*df.columns, (F.col(out) + F.coalesce("_offset", F.lit(0))).cast("long").alias(out)))
