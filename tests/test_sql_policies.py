"""The SQL table function gives the same rows as the DataFrame row-security operators."""

from __future__ import annotations

from fleetrow.functions.sql_policies import register_session_rights, secured_count_sql
from fleetrow.operators.security import visible_row_counts
from fleetrow.plans.security import secured_counts_by_function
from tests.support import data_root


def test_sql_function_counts_match_operator(spark):
    root = data_root("odd")
    sessions = spark.read.parquet(f"{root}/sessions.parquet")
    rows = spark.read.parquet(f"{root}/tenant_rows.parquet")
    rows.createOrReplaceTempView("secured_test_rows")
    register_session_rights(spark, sessions)
    expected = {(r.shard_id, r.session_id): r.visible_rows
                for r in visible_row_counts(sessions, rows).collect()}
    picked = sorted(expected)[:: max(1, len(expected) // 12)]
    read_all = [k for k in expected if sessions.where(
        f"shard_id = {k[0]} AND session_id = {k[1]} AND read_all").count()]
    for shard, session in picked + read_all[:2] + [(10**6, 1)]:
        got = spark.sql(secured_count_sql("secured_test_rows", shard, session)).first()[0]
        assert got == expected.get((shard, session), 0), (shard, session)


def test_sql_function_is_inlined_with_pushed_filter(spark):
    root = data_root("sf0.01")
    spark.read.parquet(f"{root}/tenant_rows.parquet").createOrReplaceTempView("secured_plan_rows")
    register_session_rights(spark, spark.read.parquet(f"{root}/sessions.parquet"))
    df = spark.sql(secured_count_sql("secured_plan_rows", 0, 5))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(shard_id,0)" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_function_joined_to_all_sessions_needs_no_nested_loop(spark):
    df = secured_counts_by_function(spark, data_root("sf0.01"))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
