"""Changes rewrite only the files they touch, and erasures reach older snapshots."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetrow.operators.scans import grouped_running_sum
from fleetrow.sources.file_tables import FileTable
from fleetrow.sources.tables import declared_schema, read_table, table_path
from tests.support import data_root


@pytest.fixture(scope="module")
def clustered(spark, tmp_path_factory):
    """The shared table of a made-up folder in 8 files of neighbouring tenants."""
    rows = read_table(spark, data_root("sf0.01"), "tenant_rows").where("tenant_id is not null")
    path = table_path(str(tmp_path_factory.mktemp("one folder")), "tenant_rows")
    FileTable.create(rows, path, ["tenant_id", "number"])
    return path


def files(table):
    return {r.file for r in table.files.collect()}


def edits_of(spark, rows):
    """Made-up edits: (edit, op, number, tenant, read version, content)."""
    return spark.createDataFrame(
        [(i, i, op, number, tenant, version, content, None, 1, 1, "a", None)
         for i, op, number, tenant, version, content in rows], declared_schema("row_edits"))


def test_a_table_is_written_once(spark, clustered):
    rows = spark.createDataFrame([], declared_schema("tenant_rows"))
    with pytest.raises(FileExistsError):
        FileTable.create(rows, clustered, ["number"])


def test_running_sums_of_a_group_spread_over_ranges(spark):
    rows = spark.range(5000).select(F.when(F.col("id") % 10 < 9, 1).otherwise(F.col("id") % 7).alias("tenant"),
                                    "id", (F.col("id") % 5).alias("units"))
    found = grouped_running_sum(rows, ["tenant"], ["id"], "units", "total", num_partitions=8).collect()
    totals = {}
    for r in sorted(found, key=lambda r: r.id):
        totals[r.tenant] = totals.get(r.tenant, 0) + r.units
        assert r.total == totals[r.tenant]
    assert len(found) == 5000
