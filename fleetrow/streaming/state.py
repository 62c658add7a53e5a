"""Stream merges into stored tables: session rights and the shared table.

Each micro-batch is merged into the table that the one before it left, with the operator
that the batch job uses, and rewrites only the files holding the keys it changes. The new
table is committed under the batch's id, so a replayed batch finds it and skips: a restart
neither loses nor repeats a batch, and reading tables from files cuts the lineage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrow.operators.security import refresh_sessions
from fleetrow.operators.versioning import apply_edits
from fleetrow.sources.file_tables import FileTable, file_table_written
from fleetrow.sources.small_files import folder_names
from fleetrow.sources.tables import declared_schema

SNAPSHOT_PREFIX = "snapshot-"


def latest_table(spark: SparkSession, folder: str, initial_path: str, name: str,
                 before: int | None = None) -> FileTable:
    """The newest committed table (below batch id ``before``), or the initial one."""
    batches = sorted((int(n[len(SNAPSHOT_PREFIX):]) for n in folder_names(spark, folder)
                      if n.startswith(SNAPSHOT_PREFIX)), reverse=True)
    paths = (snapshot_path(folder, b) for b in batches if before is None or b < before)
    path = next((p for p in paths if file_table_written(spark, p)), initial_path)
    return FileTable.open(spark, path, declared_schema(name))


def snapshot_path(folder: str, batch_id: int) -> str:
    """Folder of the table made by one micro-batch."""
    return f"{folder}/{SNAPSHOT_PREFIX}{batch_id:012d}"


def merge_batches(spark: SparkSession, initial_path: str, folder: str, name: str,
                  merge: Callable[[FileTable, DataFrame, str], FileTable]) -> Callable[[DataFrame, int], None]:
    """Per-batch writer: ``merge`` the batch into the latest table unless that was done before."""
    def write(batch: DataFrame, batch_id: int) -> None:
        target = snapshot_path(folder, batch_id)
        if not file_table_written(spark, target):
            merge(latest_table(spark, folder, initial_path, name, batch_id), batch, target)
    return write


def merge_sessions(table: FileTable, events: DataFrame, path: str) -> FileTable:
    """Apply refresh events, rewriting only the files of refreshed sessions."""
    refreshed = events.where(F.col("event_type") == F.lit("refresh"))
    touched, kept = table.split(table.rows_with(refreshed, ["shard_id", "session_id"]))
    return kept.with_rows(refresh_sessions(touched.read(), events), path, ["shard_id", "session_id"], register=False)


def merge_edits(table: FileTable, edits: DataFrame, path: str) -> FileTable:
    """Apply row edits, rewriting only the files of edited rows."""
    return apply_edits(table, edits, path, register=False)
