"""Tables as lists of data files, so that a change rewrites only the files it touches.

The list is stored beside the data: every file with its number of rows and the lowest and
highest value of each key. A change finds the files that can hold its keys in the list, reads
only those, and writes a new list of the untouched files and its own new ones. A small file
naming the list is written last and commits the change, so a stopped job leaves the table as
it was. Files are never changed or removed, and several snapshots can share them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetrow.runtime import new_run_dir
from fleetrow.sources.register import check_not_expired, record_snapshot
from fleetrow.sources.small_files import read_small_file, write_small_file
from fleetrow.sources.snapshots import write_snapshot

FILE = "_file"
_COMMIT = "_table.json"
_KEYS = ("tenant_id", "shard_id", "session_id", "number", "version")


def file_table_written(spark: SparkSession, path: str) -> bool:
    """Whether a finished file table lies at ``path``."""
    return read_small_file(spark, f"{path}/{_COMMIT}") is not None


class FileTable:
    """A table's schema and data files: ``file``, ``rows``, and ``low`` and ``high`` keys of each.

    ``high_water`` is the greatest row version ever given, which the rows may no longer hold;
    ``reports`` are the paths of what was reported on each change that led to this table.
    """

    def __init__(self, spark: SparkSession, schema: StructType, files: DataFrame,
                 high_water: int | None = None, reports: Sequence[str] = ()):
        self.spark, self.schema, self.files = spark, schema, files
        self.high_water, self.reports = high_water, list(reports)

    @classmethod
    def open(cls, spark: SparkSession, path: str, schema: StructType) -> FileTable:
        """The file table at ``path``; for plain Parquet the keys of its files are read first."""
        check_not_expired(spark, path)
        commit = read_small_file(spark, f"{path}/{_COMMIT}")
        if commit is not None:
            commit = json.loads(commit)
            return cls(spark, schema, spark.read.parquet(commit["files"]), commit["high_water"], commit["reports"])
        files = f"{new_run_dir(spark, 'file_keys')}/files"
        cls._listed(spark.read.schema(schema).parquet(path)).write.parquet(files)
        table = cls(spark, schema, spark.read.parquet(files))
        table.high_water = table._highest("version") if "version" in schema.fieldNames() else None
        return table

    @classmethod
    def create(cls, rows: DataFrame, path: str, cluster_by: Sequence[str], high_water: int | None = None,
               register: bool = True) -> FileTable:
        """Store ``rows`` as a new table at ``path``."""
        spark = rows.sparkSession
        return cls(spark, rows.schema, cls._listed(
            spark.createDataFrame([], rows.schema).withColumn("_metadata", F.struct(F.lit("").alias("file_path"))))
        ).with_rows(rows, path, cluster_by, high_water, register=register)

    @staticmethod
    def _listed(rows: DataFrame) -> DataFrame:
        keys = [c for c in _KEYS if c in rows.columns]
        return rows.groupBy(F.col("_metadata.file_path").alias("file")).agg(
            F.count(F.lit(1)).alias("rows"), F.struct(*[F.min(c).alias(c) for c in keys]).alias("low"),
            F.struct(*[F.max(c).alias(c) for c in keys]).alias("high"))

    def _read(self, files: DataFrame) -> DataFrame:
        paths = [unquote(r.file) for r in files.select("file").toLocalIterator()]
        if not paths:
            return self.spark.createDataFrame([], self.schema).withColumn(FILE, F.lit(None).cast("string"))
        return self.spark.read.schema(self.schema).parquet(*paths).withColumn(FILE, F.col("_metadata.file_path"))

    def read(self) -> DataFrame:
        """All rows."""
        return self._read(self.files).drop(FILE)

    def rows_and_files(self) -> DataFrame:
        """All rows, with the file that holds each in ``_file``."""
        return self._read(self.files)

    def count(self) -> int:
        """The number of rows, without reading them."""
        return self.files.agg(F.sum("rows")).first()[0] or 0

    def _highest(self, key: str) -> int | None:
        return self.files.agg(F.max(f"high.{key}")).first()[0]

    def rows_with(self, keys: DataFrame, on: Sequence[str]) -> DataFrame:
        """Rows with one of ``keys``, and the file of each.

        Files are left out by their lowest and highest keys, and the bounds also reach the
        Parquet scan. The keys are stored first, so that Spark knows their size and can spare
        the table a shuffle.
        """
        path = new_run_dir(self.spark, "changed_keys")
        keys.select(*on).distinct().write.parquet(path)
        keys = self.spark.read.parquet(path)
        bounds = keys.agg(*[f(c) for c in on for f in (F.min, F.max)]).first()
        files, within = self.files, F.lit(True)
        for c, low, high in zip(on, bounds[::2], bounds[1::2]):
            files = files.where((F.col(f"high.{c}") >= F.lit(low)) & (F.col(f"low.{c}") <= F.lit(high)))
            within &= F.col(c).between(F.lit(low), F.lit(high))
        return self._read(files).where(within).join(keys, list(on), "left_semi")

    def split(self, rows: DataFrame) -> tuple[FileTable, FileTable]:
        """The files that ``rows`` (with ``_file``) come from, and the others."""
        path = new_run_dir(self.spark, "touched_files")
        rows.select(F.col(FILE).alias("file")).distinct().write.parquet(path)
        touched = self.spark.read.parquet(path)
        return tuple(FileTable(self.spark, self.schema, self.files.join(touched, "file", how), self.high_water, self.reports)
                     for how in ("left_semi", "left_anti"))

    def with_rows(self, rows: DataFrame, path: str, cluster_by: Sequence[str], high_water: int | None = None,
                  report: DataFrame | None = None, register: bool = True) -> FileTable:
        """Write a table of these files and new ones holding ``rows`` to ``path``, with its high-water version.

        The mark is at least that of these files and that of the new rows. A ``report`` on the
        change is stored with it.
        """
        attempt = uuid.uuid4().hex[:12]
        data, files = f"{path}/_data-{attempt}", f"{path}/_files-{attempt}"
        write_snapshot(rows.select(*self.schema.fieldNames()), data, cluster_by=cluster_by, register=False)
        new = self._listed(self.spark.read.schema(self.schema).parquet(data))
        self.files.unionByName(new).coalesce(1).write.parquet(files)
        table = FileTable(self.spark, self.schema, self.spark.read.parquet(files), reports=self.reports)
        if report is not None:
            table.reports.append(f"{path}/_report-{attempt}")
            report.write.parquet(table.reports[-1])
        if "version" in self.schema.fieldNames():
            marks = (high_water, self.high_water, table._highest("version"))
            table.high_water = max((m for m in marks if m is not None), default=None)
        commit = {"files": files, "high_water": table.high_water, "reports": table.reports}
        if not write_small_file(self.spark, f"{path}/{_COMMIT}", json.dumps(commit) + "\n"):
            raise FileExistsError(f"{path} holds a table already")
        if register:
            record_snapshot(self.spark, path)
        return table
