"""Small hand-built cases with known answers, plus plan shape checks.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from fleetrow.functions.columns import (bytes_to_version, qualified_name, replace_marked_block,
                                        version_hex, version_to_bytes)
from fleetrow.operators import security as sec
from fleetrow.operators.scans import global_scan
from fleetrow.sources.tables import declared_schema

T0 = dt.datetime(2026, 1, 5, 12, 0, 0)


def test_version_bytes_round_trip(spark):
    df = spark.createDataFrame([(2046,), (2047,), (2049,), (-1,), (None,)], "v bigint")
    out = df.select("v", version_hex("v").alias("h"),
                    bytes_to_version(version_to_bytes("v")).alias("back")).collect()
    got = {r.v: (r.h, r.back) for r in out}
    assert got[2047] == ("00000000000007FF", 2047)
    assert got[2046][0] < got[2047][0] < got[2049][0]
    assert got[-1] == ("FFFFFFFFFFFFFFFF", -1)
    assert got[None] == (None, None)


def test_short_binary_is_not_a_version(spark):
    df = spark.createDataFrame([(bytearray(b"\x07\xff"),)], "b binary")
    assert df.select(bytes_to_version("b")).first()[0] is None


def test_qualified_name_quotes_parts(spark):
    df = spark.createDataFrame([("dbo", "a]b", "ix"), ("dbo", None, "ix")], "s string, o string, i string")
    got = [r[0] for r in df.select(qualified_name("s", "o", "i")).collect()]
    assert got == ["[dbo].[a]]b].[ix]", None]


def test_marked_block_is_case_blind_idempotent_and_literal(spark):
    body = ["a { x: $1 }", "b \\ c"]
    df = spark.createDataFrame(
        [(1, "<html><STYLE>old</Style> mid <style>\n two </style>end"),
         (2, "no markers here"), (3, "<style> never closed"), (4, None)],
        "id int, t string")
    once = df.select("id", replace_marked_block("t", "<style>", "</style>", body).alias("t"))
    twice = once.select("id", replace_marked_block("t", "<style>", "</style>", body).alias("t"))
    a = {r.id: r.t for r in once.collect()}
    b = {r.id: r.t for r in twice.collect()}
    block = "<style>\n        a { x: $1 }\r\n        b \\ c\n    </style>"
    assert a[1] == f"<html>{block} mid {block}end"
    assert a[2] == "no markers here"
    assert a[3] == "<style> never closed"
    assert a[4] is None
    assert a == b


def test_global_numbering_ignores_partitioning(spark):
    # A hot key holds a third of the rows; ties are broken by the second key.
    rows = [(1 if i % 3 == 0 else i, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k bigint, j bigint")
    results = []
    for parts in (1, 7):
        split = df.repartition(parts)
        numbered = global_scan(split, ["k", "j"], sums=["j"], num_partitions=5)
        results.append(sorted((r.k, r.j, r.row_no, r.j_running) for r in numbered.collect()))
    assert results[0] == results[1]
    ordered = sorted(rows)
    assert [r[2] for r in results[0]] == list(range(1, 3001))
    running = 0
    expected = []
    for k, j in ordered:
        running += j
        expected.append((k, j, len(expected) + 1, running))
    assert results[0] == expected


def _sessions(spark, rows):
    return spark.createDataFrame(rows, declared_schema("sessions"))


def _tenant_rows(spark, rows):
    full = [(n, t, s, f"g{n}", "x", "OPEN", 1.0, None, 0, n, None, T0) for n, t, s in rows]
    return spark.createDataFrame(full, declared_schema("tenant_rows"))


def test_visible_counts_cover_read_all_own_tenant_and_unknown(spark):
    rows = _tenant_rows(spark, [(1, 7, 1), (2, 7, 1), (3, 8, 1), (4, None, 1), (5, 7, 2)])
    sessions = _sessions(spark, [
        (1, 1, 7, False, "u1", T0),   # own tenant on shard 1: rows 1, 2
        (1, 2, 7, True, "admin", T0),  # read-all on its own tenant: every shard-1 row once
        (1, 3, None, None, None, None),  # never refreshed: nothing
        (2, 1, 9, False, "u2", T0),   # tenant without rows
    ])
    got = {(r.shard_id, r.session_id): r.visible_rows
           for r in sec.visible_row_counts(sessions, rows).collect()}
    assert got == {(1, 1): 2, (1, 2): 4, (1, 3): 0, (2, 1): 0}


def test_single_session_filter_reaches_the_scan(spark, tmp_path):
    path = str(tmp_path / "rows")
    _tenant_rows(spark, [(1, 7, 1), (2, 8, 1)]).write.parquet(path)
    rows = spark.read.parquet(path)
    sessions = _sessions(spark, [(1, 1, 7, False, "u1", T0)])
    df = sec.rows_for_session(rows, sessions, 1, 1)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "EqualTo(tenant_id,7)" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert [r.number for r in df.collect()] == [1]


def test_refresh_rule_first_non_null_versus_any(spark):
    sessions = _sessions(spark, [(1, 1, None, False, None, None), (1, 2, None, False, None, None),
                                 (1, 3, None, False, None, None)])
    log = spark.createDataFrame([
        (1, 1, 1, "admin", "refresh", T0, 5, False, None, True),  # reader 0, admin 1
        (2, 1, 2, "owner", "refresh", T0, 6, None, True, None),
        (3, 1, 3, "nobody", "refresh", T0, 7, None, None, None),
    ], declared_schema("session_log"))
    first = {r.session_id: r.read_all for r in sec.refresh_sessions(sessions, log).collect()}
    anyof = {r.session_id: r.read_all for r in sec.refresh_sessions(sessions, log, "any").collect()}
    assert first == {1: False, 2: True, 3: False}
    assert anyof == {1: True, 2: True, 3: False}


def test_one_violation_blocks_the_whole_insert_batch(spark):
    sessions = _sessions(spark, [(1, 1, 7, False, "u1", T0), (1, 2, 8, False, "u2", T0)])
    edits = spark.createDataFrame([
        (1, 1, "insert", 100, 7, None, "a", None, 1, 1, "u1", T0),
        (2, 2, "insert", 101, 9, None, "b", None, 1, 1, "u1", T0),  # other tenant
        (3, 3, "insert", 102, 8, None, "c", None, 1, 2, "u2", T0),
    ], declared_schema("row_edits"))
    got = {r.edit_id: r.verdict for r in sec.check_inserts(edits, sessions).collect()}
    assert got == {1: "blocked", 2: "violation", 3: "inserted"}


def _catalog(spark):
    objects = spark.createDataFrame([
        (1, 10, "dbo", "Orders", False, ["Id", "Tenant", "Placed", "Total"]),
        (1, 11, "sys", "Orders", True, ["Id"]),
    ], declared_schema("catalog_objects"))
    indexes = spark.createDataFrame([
        (1, 10, 1, "PK_Orders", 1, True, True, False),
        (1, 10, 2, "IX_Orders_Tenant", 2, False, False, False),
    ], declared_schema("catalog_indexes"))
    columns = spark.createDataFrame([
        (1, 10, 1, 1, 1, 1, False, False),
        (1, 10, 2, 1, 2, 1, False, False),
        (1, 10, 2, 2, 3, 2, True, False),
        (1, 10, 2, 3, 4, 0, False, True),
    ], declared_schema("catalog_index_columns"))
    desired = spark.createDataFrame([
        (1, "dbo", "Orders", "PK_Orders", "Id", 1, False, False),
        (2, "dbo", "Orders", "IX_Orders_Tenant", "Tenant", 1, False, False),
        (3, "dbo", "Orders", "IX_Orders_Tenant", "Placed", 2, True, False),
    ], declared_schema("desired_indexes"))
    shards = spark.createDataFrame([(1, "EU", "h1", 100, T0, True)], declared_schema("shards"))
    return objects, indexes, columns, desired, shards
