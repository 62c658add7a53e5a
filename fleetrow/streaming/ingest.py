"""Continuous ingest of the request log into a deduplicated, day-partitioned table.

Copies of a request share its request_id and event time, so they always
fall in the same day partition, however far apart they arrive. Each
micro-batch is deduplicated on its own and then anti-joined against only
the target's partitions for the days it touches; nothing is kept in
streaming state, and late rows are kept. Because the anti join sees what
earlier batches (and a replay of this one) already wrote, a restart never
writes a request twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrow.functions.columns import utc_day
from fleetrow.sources.tables import declared_schema
from fleetrow.streaming.runner import _is_dir, drain, table_stream

def day_schema():
    """The request log's declared schema plus the ``day`` partition column."""
    return declared_schema("requests").add("day", "date")


def new_requests(batch: DataFrame, target: DataFrame | None) -> DataFrame:
    """The batch's requests not yet in ``target``, one row per request_id, with ``day``."""
    rows = batch.dropDuplicates(["request_id"]).withColumn("day", utc_day("ts"))
    if target is None:
        return rows
    days = [r[0] for r in rows.select("day").distinct().collect()]
    if not days:
        return rows
    seen = target.where(F.col("day").isin(days)).select("day", "request_id")
    return rows.join(seen, ["day", "request_id"], "left_anti")


def ingest_batch(spark: SparkSession, table: str):
    """The per-batch writer for ``drain``: append new requests to ``table`` by day."""
    def write(batch: DataFrame, batch_id: int) -> None:
        schema = day_schema()
        target = spark.read.schema(schema).parquet(table) if _is_dir(spark, table) else None
        fresh = new_requests(batch, target).select(*schema.fieldNames())
        fresh.write.mode("append").partitionBy("day").parquet(table)
    return write


def ingest_requests(spark: SparkSession, root: str, table: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the request log of ``root`` into ``table`` and return the table."""
    stream = table_stream(spark, root, "requests", max_files_per_trigger)
    drain(stream, checkpoint, ingest_batch(spark, table), name=None)
    if not _is_dir(spark, table):
        return spark.createDataFrame([], day_schema())
    return spark.read.schema(day_schema()).parquet(table)
