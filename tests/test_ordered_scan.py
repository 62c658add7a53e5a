"""Global numbering over more rows than the sample that ranges are drawn from."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetrow.operators.scans import global_scan


def test_numbers_stay_distinct_and_in_order_with_columns_outside_the_order(spark):
    rows = spark.range(0, 400_000, 1, 16).select(
        F.xxhash64("id").alias("key"), F.sha2(F.col("id").cast("string"), 256).alias("content"), F.lit(2).alias("units"))
    numbered = global_scan(rows, ["key"], index_col="number", sums=["units"]).cache()
    found = numbered.agg(F.count_distinct("number"), F.min("number"), F.max("number"),
                         F.sum((F.col("units_running") != 2 * F.col("number")).cast("int"))).first()
    assert tuple(found) == (400_000, 1, 400_000, 0)
    halves = numbered.groupBy((F.col("number") > 200_000).alias("late")).agg(F.min("key"), F.max("key"))
    early, late = sorted(halves.collect())
    assert early[2] < late[1]
