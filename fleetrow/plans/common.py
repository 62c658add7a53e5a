"""Helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetrow.runtime import new_run_dir
from fleetrow.sources.snapshots import write_snapshot
from fleetrow.sources.tables import read_table


def load(spark: SparkSession, root: str, name: str, strict: bool = False) -> DataFrame:
    return read_table(spark, root, name, strict=strict)


def snapshot(spark: SparkSession, df: DataFrame, job: str, name: str, **write_opts) -> tuple[DataFrame, str]:
    """Write ``df`` to a fresh folder of this job's run and read it back."""
    path = f"{new_run_dir(spark, job)}/{name}"
    write_snapshot(df, path, **write_opts)
    return spark.read.parquet(path), path
