"""A register of the stored snapshots that hold tenants' rows.

Whoever erases a tenant has to know where older copies of its rows lie. Every snapshot with a
tenant column is entered here when it is written. An expired snapshot can no longer be opened
by this library; its files are left for the storage's own retention rules to remove.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import SparkSession

from fleetrow.runtime import work_root
from fleetrow.sources.small_files import path_exists, read_small_file, write_small_file

_EXPIRED = "_expired.json"


class SnapshotExpired(RuntimeError):
    """A snapshot was expired because it holds rows that had to be erased."""


def _register(spark: SparkSession) -> str:
    return f"{work_root(spark)}/fleetrow/register"


def _now() -> str:
    return dt.datetime.now(dt.timezone.utc).isoformat()


def record_snapshot(spark: SparkSession, path: str) -> None:
    """Enter a snapshot that was just written."""
    write_small_file(spark, f"{_register(spark)}/{uuid.uuid4().hex}.json",
                     json.dumps({"path": path, "written_at": _now()}) + "\n")


def stored_snapshots(spark: SparkSession) -> list[str]:
    """Paths of all snapshots in the register that still exist and are not expired."""
    if not path_exists(spark, _register(spark)):
        return []
    entries = spark.read.schema("path string, written_at string").json(_register(spark)).distinct()
    return [r.path for r in entries.orderBy("written_at").toLocalIterator()
            if path_exists(spark, r.path) and not path_exists(spark, f"{r.path}/{_EXPIRED}")]


def expire_snapshot(spark: SparkSession, path: str, reason: str) -> None:
    """Mark a snapshot as expired."""
    write_small_file(spark, f"{path}/{_EXPIRED}", json.dumps({"reason": reason, "expired_at": _now()}) + "\n")


def check_not_expired(spark: SparkSession, path: str) -> None:
    """Raise SnapshotExpired for an expired snapshot."""
    if path_exists(spark, f"{path}/{_EXPIRED}"):
        raise SnapshotExpired(path)
