"""Files written before and after a column was widened read as one table."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetrow.plans.migration import read_widened, schema_widen_column, widen_as_written
from fleetrow.sources.tables import table_path
from tests.support import data_root


def test_int_and_bigint_files_read_together(spark, tmp_path):
    path = table_path(data_root("odd"), "tenant_rows")
    old = spark.read.parquet(path)
    old.limit(3).withColumn("c1", F.lit(2**40)).write.parquet(str(tmp_path / "new"))
    found = read_widened(spark, [path, str(tmp_path / "new")])
    assert found.schema["c1"].dataType.simpleString() == "bigint"
    assert found.where(f"c1 = {2**40}").count() == 3 and found.count() == old.count() + 3


def test_only_changed_rows_are_written_anew(spark):
    path = table_path(data_root("odd"), "tenant_rows")
    old = spark.read.parquet(path)
    for changed in (F.col("c2") % 2 == 0, F.lit(False), F.lit(True)):
        found = widen_as_written(spark, path, changed)
        back = found.withColumn("c1", F.col("c1").cast("int"))
        assert back.exceptAll(old).isEmpty() and old.exceptAll(back).isEmpty()
    assert len(schema_widen_column(spark, data_root("odd")).inputFiles()) > len(old.inputFiles())
