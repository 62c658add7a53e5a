"""Snapshot writes: every change is written to a new folder and read back.

Parquet tables cannot be updated in place, so a job validates first, then
writes a complete new snapshot (or an appended part) to a folder it has never
written before. Reading the snapshot back also cuts the lineage of the plan
that produced it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from fleetrow.sources.register import record_snapshot
from fleetrow.sources.small_files import path_exists


def write_snapshot(df: DataFrame, path: str, *, partition_by: Sequence[str] = (),
                   cluster_by: Sequence[str | Column] = (), num_partitions: int | None = None,
                   compression: str | None = None, mode: str = "errorifexists",
                   register: bool = True) -> str:
    """Write ``df`` as Parquet at ``path``.

    ``cluster_by`` range-partitions on those keys and sorts within each file,
    so every file covers a narrow key range and Parquet statistics let key
    filters skip files and row groups. Ranging on the full key (for example
    tenant and row number) splits a hot tenant over several files and tasks.
    """
    out = df
    if cluster_by:
        n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        out = out.repartitionByRange(n, *cluster_by).sortWithinPartitions(*cluster_by)
    writer = out.write.mode(mode)
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    if register and "tenant_id" in df.columns:
        record_snapshot(df.sparkSession, path)
    return path


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its _SUCCESS marker exists)."""
    return path_exists(spark, f"{path}/_SUCCESS")
