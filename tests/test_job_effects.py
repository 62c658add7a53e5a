"""What jobs write: failures that cannot be hidden, blocked batches, erased rows."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F
from fleetrow.plans import placement, security
from fleetrow.runtime import work_root
from fleetrow.sources.tables import read_table
from tests.support import data_root


def latest_run(spark, job: str) -> str:
    return sorted(glob.glob(f"{work_root(spark)}/fleetrow/{job}/*"))[-1]


def test_blocked_insert_batches_write_nothing(spark):
    verdicts = security.guarded_insert(spark, data_root("sf0.1"))
    run = latest_run(spark, "guarded_insert")
    source = read_table(spark, data_root("sf0.1"), "tenant_rows")
    appended = read_table(spark, run, "tenant_rows").join(source, ["row_guid"], "left_anti")
    inserted = verdicts.where(F.col("verdict") == "inserted")
    assert appended.count() == inserted.count()
    assert appended.join(verdicts.where(F.col("verdict") != "inserted"), ["number"],
                         "left_semi").join(inserted, ["number"], "left_anti").count() == 0
    assert verdicts.where(F.col("verdict") == "blocked").count() > 0


def test_erased_tenants_leave_no_rows(spark):
    root = data_root("sf0.01")
    report = {r.table_name: r for r in placement.erase_tenants(spark, root).collect()}
    run = latest_run(spark, "erase_tenants")
    erased = spark.read.parquet(f"{root}/tenants.parquet") \
        .where(F.col("status") == "erasure_requested").select("tenant_id").distinct()
    for name in ("tenants", "tenant_rows", "requests", "sessions"):
        kept = read_table(spark, run, name)
        assert kept.join(erased, ["tenant_id"], "left_semi").count() == 0
        assert kept.count() == report[name].rows_kept
    assert sum(r.rows_removed for r in report.values()) > 0
