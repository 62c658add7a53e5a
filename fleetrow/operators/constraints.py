"""Constraint validation as jobs: each check returns its violations as a DataFrame.

Parquet tables cannot enforce keys or check rules, so rules are validated
before a write, and the violations are data to report or quarantine. Rules
are evaluated in one pass: every rule is a column expression, failed rule
names are collected into a sorted array per row, and counts per rule are
``count_if`` aggregates of a single scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def failed_rules(rules: Sequence[tuple[str, Column]]) -> Column:
    """Sorted names of the rules whose condition is false (a null condition passes)."""
    names = [F.when(~F.coalesce(cond, F.lit(True)), F.lit(name)) for name, cond in rules]
    return F.array_sort(F.array_compact(F.array(*names)))


def rule_violations(df: DataFrame, rules: Sequence[tuple[str, Column]],
                    keep: Sequence[str]) -> DataFrame:
    """Rows breaking at least one rule, with ``keep`` columns and the failed rule names."""
    out = df.select(*keep, failed_rules(rules).alias("failed"))
    return out.where(F.size("failed") > 0)


def key_violations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Key values carried by more than one row, with how many; nulls compare equal."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def filtered_unique_violations(df: DataFrame, cols: Sequence[str], where: Column) -> DataFrame:
    """Uniqueness of ``cols`` among the rows meeting ``where``."""
    return key_violations(df.where(where), cols)


def rule_report(df: DataFrame, rules: Sequence[tuple[str, Column]],
                since: Column | None = None, all_rows: bool = True) -> DataFrame:
    """Per rule: rows checked, rows failed, and whether the rule may now be trusted.

    With ``since`` only rows meeting it are checked, and a rule checked
    only on new rows is never trusted.
    """
    checked = df if since is None else df.where(since)
    aggs = [F.count(F.lit(1)).alias("_checked")]
    aggs += [F.count_if(~F.coalesce(cond, F.lit(True))).alias(f"_f{i}")
             for i, (_, cond) in enumerate(rules)]
    one = checked.agg(*aggs)
    full = since is None and all_rows
    stack = ", ".join(f"'{name}', _f{i}" for i, (name, _) in enumerate(rules))
    return one.selectExpr("_checked", f"stack({len(rules)}, {stack}) AS (rule, failed_rows)") \
        .select("rule", F.col("_checked").cast("long").alias("checked_rows"),
                F.col("failed_rows").cast("long").alias("failed_rows"),
                (F.lit(full) & (F.col("failed_rows") == 0)).alias("trusted"))


def orphans(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str,
            label: str) -> DataFrame:
    """Non-null child keys with no equal parent key, and how many child rows carry each.

    The child side is aggregated to one row per key before the anti join,
    so a hot key costs one partial count, and the join moves only keys.
    """
    keys = child.where(F.col(child_col).isNotNull()).groupBy(child_col) \
        .agg(F.count(F.lit(1)).alias("orphan_rows"))
    parents = parent.select(F.col(parent_col).alias(child_col)).distinct()
    return keys.join(parents, [child_col], "left_anti").select(
        F.lit(label).alias("child"), F.col(child_col).cast("long").alias("child_key"),
        "orphan_rows")


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: position, DDL type name, null count and greatest length; all in one scan."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"_n{i}"))
        t = f.dataType.simpleString()
        if t in ("string", "binary"):
            aggs.append(F.max(F.length(c)).alias(f"_l{i}"))
        else:
            aggs.append(F.lit(None).cast("int").alias(f"_l{i}"))
    one = df.agg(*aggs)
    entries = ", ".join(
        f"'{f.name}', {i + 1}, '{f.dataType.simpleString()}', _n{i}, CAST(_l{i} AS INT)"
        for i, f in enumerate(fields))
    return one.selectExpr(
        f"stack({len(fields)}, {entries}) AS (column_name, position, data_type, null_count, "
        "max_length)", "_rows AS rows") \
        .select("column_name", F.col("position").cast("int"), "data_type",
                F.col("null_count").cast("long"), "max_length", F.col("rows").cast("long"))
