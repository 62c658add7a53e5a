"""Online schema change on Parquet snapshots: add, widen, drop, expand and contract.

Every step is repeatable. Old files keep their old schema; reading them
with the new declared schema yields nulls for added columns, which the
reader fills with the column's default, and int files read as bigint.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


@dataclass(frozen=True)
class NewColumn:
    """A column to add: name, type, and a default (a literal or Column; None for nullable)."""
    name: str
    data_type: str
    default: object = None


def add_columns(df: DataFrame, columns: Sequence[NewColumn]) -> DataFrame:
    """Add each column that is missing; fill nulls of existing ones with their default.

    Filling also covers rows of old files read under the new schema, so the
    result is the same whether or not the column was already there.
    """
    out = df
    for c in columns:
        if c.default is None:
            value = F.lit(None).cast(c.data_type)
        else:
            value = (c.default if isinstance(c.default, Column) else F.lit(c.default)).cast(c.data_type)
        if c.name in out.columns:
            if c.default is not None:
                out = out.withColumn(c.name, F.coalesce(F.col(c.name), value))
        else:
            out = out.withColumn(c.name, value)
    return out


def widen_column(df: DataFrame, name: str, data_type: DataType | str) -> DataFrame:
    """Cast one column to a wider type in place, keeping values, nulls and column order."""
    return df.withColumn(name, F.col(name).cast(data_type))


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop columns; names that do not exist are ignored, so this is repeatable."""
    return df.drop(*names)


def to_cents(amount: Column) -> Column:
    """Money to integer cents, rounding half away from zero (exact decimal arithmetic)."""
    return F.round(amount.cast("decimal(38,10)") * F.lit(100), 0).cast("long")


class MigrationCheckFailed(RuntimeError):
    """The backfilled column does not match the old one; contracting would lose data."""


def expand_cents(df: DataFrame, old: str = "amount", new: str = "amount_cents") -> DataFrame:
    """Expand: add the new column beside the old one, backfilled where it is still null."""
    if new in df.columns:
        return df.withColumn(new, F.coalesce(F.col(new), to_cents(F.col(old))))
    return df.withColumn(new, to_cents(F.col(old)))


def cents_mismatches(df: DataFrame, old: str = "amount", new: str = "amount_cents") -> int:
    """Rows where the new column is not null-safe equal to the converted old one."""
    return df.where(~F.col(new).eqNullSafe(to_cents(F.col(old)))).count()


def contract(df: DataFrame, old: str = "amount") -> DataFrame:
    return df.drop(old)


def revert(df: DataFrame, new: str = "amount_cents") -> DataFrame:
    return df.drop(new)
