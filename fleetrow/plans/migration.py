"""Schema-change jobs on the shared table: add, widen, drop, expand and contract."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetrow.functions.columns import filler_text
from fleetrow.operators import migration as m
from fleetrow.plans.common import load
from fleetrow.runtime import new_run_dir
from fleetrow.sources.snapshots import write_snapshot
from fleetrow.sources.tables import declared_schema, table_path

def added_columns() -> list[m.NewColumn]:
    """c3 (non-null, 0), filler ('x' x 1000 padded to 2000 characters) and a nullable note."""
    return [
        m.NewColumn("c3", "int", 0),
        m.NewColumn("filler", "string", filler_text("x", 1000, 2000)),
        m.NewColumn("note", "string", None),
    ]


def read_with_added_columns(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read snapshot files under the extended schema; columns absent from a file get defaults."""
    base = [f"`{f.name}` {f.dataType.simpleString()}" for f in declared_schema("tenant_rows").fields]
    new = added_columns()
    extended = StructType.fromDDL(", ".join(base + [f"`{c.name}` {c.data_type}" for c in new]))
    return m.add_columns(spark.read.schema(extended).parquet(*paths), new)


def schema_add_column(spark: SparkSession, root: str) -> DataFrame:
    """Add c3 (0), a 2000-character filler and a nullable note; old files read with the defaults."""
    return read_with_added_columns(spark, [table_path(root, "tenant_rows")])


SCHEMA_ADD_COLUMN_SQL = """
SELECT *, 0 AS c3, rpad(repeat('x', 1000), 2000, ' ') AS filler, CAST(NULL AS VARCHAR) AS note
FROM tenant_rows
"""


def widened_schema(column: str = "c1", data_type: str = "bigint") -> StructType:
    fields = []
    for f in declared_schema("tenant_rows").fields:
        fields.append(f"`{f.name}` {data_type if f.name == column else f.dataType.simpleString()}")
    return StructType.fromDDL(", ".join(fields))


def read_widened(spark: SparkSession, paths: list[str], column: str = "c1") -> DataFrame:
    """Read old (int) and new (bigint) files of one table together under the wider schema."""
    return spark.read.schema(widened_schema(column)).parquet(*paths)


def widen_as_written(spark: SparkSession, path: str, changed: Column, column: str = "c1",
                     data_type: str = "bigint") -> DataFrame:
    """Widen a column without rewriting the table: only ``changed`` rows go to files of the new type.

    The old files stay as they are. One scan reads both kinds under the wider schema and
    leaves out the old copies of the rows that have moved.
    """
    folder = new_run_dir(spark, "widen_column")
    changed = F.coalesce(changed, F.lit(False))
    old = spark.read.schema(declared_schema("tenant_rows")).parquet(path)
    write_snapshot(m.widen_column(old.where(changed), column, data_type), f"{folder}/widened")
    is_new = F.col("_metadata.file_path").contains(folder.rsplit("/", 1)[-1])
    return read_widened(spark, [path, f"{folder}/widened"], column).where(is_new | ~changed)


def schema_widen_column(spark: SparkSession, root: str) -> DataFrame:
    """Widen c1 from int to bigint, keeping values and nulls.

    Rows of the latest day of changes are written anew as bigint; all others are read from
    their int files.
    """
    path = table_path(root, "tenant_rows")
    latest = spark.read.parquet(path).agg(F.date_trunc("day", F.max("updated_at"))).first()[0]
    return widen_as_written(spark, path, F.col("updated_at") >= F.lit(latest))


SCHEMA_WIDEN_COLUMN_SQL = """
SELECT number, tenant_id, shard_id, row_guid, content, status, amount, CAST(c1 AS BIGINT) AS c1,
       c2, version, version_bytes, updated_at
FROM tenant_rows
"""


def schema_drop_columns(spark: SparkSession, root: str, names=("c1", "c2")) -> DataFrame:
    """Drop the named columns; names that are already gone are ignored."""
    return m.drop_columns(load(spark, root, "tenant_rows"), list(names))


SCHEMA_DROP_COLUMNS_SQL = """
SELECT number, tenant_id, shard_id, row_guid, content, status, amount, version, version_bytes,
       updated_at
FROM tenant_rows
"""


def expand_contract_amount_cents(spark: SparkSession, root: str,
                                 phase: str = "contract") -> DataFrame:
    """Move amount to integer cents online: expand, verify, then contract (or revert).

    Each phase writes a new snapshot. Contract runs only when the backfilled
    column matches the old one on every row; otherwise it fails.
    """
    if phase not in ("expand", "contract", "revert"):
        raise ValueError(f"unknown phase {phase!r}")
    rows = load(spark, root, "tenant_rows")
    run = new_run_dir(spark, "expand_contract_amount_cents")
    expanded_path = f"{run}/expanded"
    write_snapshot(m.expand_cents(rows), expanded_path)
    expanded = spark.read.parquet(expanded_path)
    if phase == "expand":
        return expanded
    if phase == "revert":
        write_snapshot(m.revert(expanded), f"{run}/reverted")
        return spark.read.parquet(f"{run}/reverted")
    bad = m.cents_mismatches(expanded)
    if bad:
        raise m.MigrationCheckFailed(f"{bad} rows differ between amount and amount_cents")
    write_snapshot(m.contract(expanded), f"{run}/contracted")
    return spark.read.parquet(f"{run}/contracted")


EXPAND_CONTRACT_AMOUNT_CENTS_SQL = """
SELECT number, tenant_id, shard_id, row_guid, content, status, c1, c2, version, version_bytes,
       updated_at, CAST(round(CAST(amount AS DECIMAL(38, 10)) * 100, 0) AS BIGINT) AS amount_cents
FROM tenant_rows
"""


