"""Session and working-folder helpers.

Jobs that write snapshots put them under the shared folder named by the
session's ``spark.checkpoint.dir`` so that every executor can reach them and
lineage can be cut by reading back what was written.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "fleetrow", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings these jobs assume.

    UTC session time, AQE with skew-join splitting and partition coalescing,
    Arrow for the few pandas steps, and no web UI.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.autoBroadcastJoinThreshold": "32m",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    master = spark.conf.get("spark.master", "") or ""
    return master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder for snapshots and checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without that setting gets a private temporary
    folder; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current.rstrip("/")
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="fleetrow-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never-reused folder for one run of one job."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{work_root(spark)}/fleetrow/{job}/{stamp}-{uuid.uuid4().hex[:12]}"
