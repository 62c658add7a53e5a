"""Intermediate tables in the shared folder."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession

from fleetrow.runtime import new_run_dir


def store(rows: DataFrame, path: str) -> DataFrame:
    """Write rows once and read them back, which cuts lineage and survives lost executors.

    Spark keeps the shuffle files of a finished job until the driver collects its garbage,
    which may take long; asking for that here frees their disk before the next step.
    """
    schema, spark = rows.schema, rows.sparkSession
    rows.write.parquet(path)
    del rows
    gc.collect()
    spark.sparkContext._jvm.System.gc()
    return spark.read.schema(schema).parquet(path)


class StoredTables:
    """The intermediate tables of one run, each dropped once nothing reads it any more."""

    def __init__(self, spark: SparkSession, job: str):
        self._spark, self._folder = spark, new_run_dir(spark, job)
        self._made: set[str] = set()

    def store(self, name: str, rows: DataFrame) -> DataFrame:
        if name in self._made:
            raise ValueError(f"{name} is stored already")
        stored = store(rows, f"{self._folder}/{name}")
        self._made.add(name)
        return stored

    def drop(self, *names: str) -> None:
        """Delete tables that this object stored."""
        jvm = self._spark.sparkContext._jvm
        for name in names:
            self._made.remove(name)
            path = jvm.org.apache.hadoop.fs.Path(f"{self._folder}/{name}")
            path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
