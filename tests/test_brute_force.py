"""Jobs without reference SQL, checked against plain Python versions or exact answers."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from fleetrow.plans import placement, usage
from tests.support import data_root, duck

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_move_plan_matches_sequential_greedy(spark, scale):
    root = data_root(scale)
    con = duck(root)
    t = con.sql("SELECT DISTINCT tenant_id, upper(trim(jurisdiction, ' \t\n\r')) AS j, home_shard "
                "FROM tenants").df()
    s = con.sql("SELECT * FROM shards").df()
    u = con.sql("SELECT tenant_id, sum(units) AS u FROM (SELECT DISTINCT * FROM requests) "
                "WHERE tenant_id IS NOT NULL GROUP BY 1").df()
    t = t.merge(u, on="tenant_id", how="left").fillna({"u": 0})
    juris = {int(r.shard_id): r.jurisdiction for r in s.itertuples()}
    active = sorted(int(r.shard_id) for r in s.itertuples() if r.is_active)
    load = {sid: 0 for sid in juris}
    for r in t.itertuples():
        if pd.notna(r.home_shard) and int(r.home_shard) in load:
            load[int(r.home_shard)] += int(r.u)
    misplaced = [r for r in t.itertuples()
                 if pd.notna(r.home_shard) and int(r.home_shard) in juris and pd.notna(r.j)
                 and r.j != juris[int(r.home_shard)]]
    misplaced.sort(key=lambda r: (-r.u, r.tenant_id))
    expected = []
    for step, r in enumerate(misplaced, 1):
        options = [sid for sid in active if juris[sid] == r.j]
        to = min(options, key=lambda sid: (load[sid], sid)) if options else None
        if to is not None:
            load[int(r.home_shard)] -= int(r.u)
            load[to] += int(r.u)
        expected.append((int(r.tenant_id), int(r.home_shard), to, int(r.u), step))
    got = sorted((r.tenant_id, r.from_shard, r.to_shard, r.units, r.step)
                 for r in placement.residency_move_plan(spark, root).collect())
    assert got == sorted(expected, key=lambda x: x[4]) or sorted(got, key=lambda x: x[4]) == expected
    assert len(got) == len(expected)


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_sessions_within_error(spark, scale):
    root = data_root(scale)
    exact = duck(root).sql("""
        SELECT tenant_id, CAST(timezone('UTC', ts) AS DATE) AS day,
               count(DISTINCT (shard_id, session_id)) AS n
        FROM requests WHERE tenant_id IS NOT NULL AND session_id IS NOT NULL GROUP BY ALL""").df()
    got = usage.approx_distinct_sessions(spark, root).toPandas()
    got["day"] = pd.to_datetime(got["day"])
    exact["day"] = pd.to_datetime(exact["day"])
    m = exact.merge(got, on=["tenant_id", "day"], how="outer", indicator=True)
    assert (m["_merge"] == "both").all()
    err = (m["est_sessions"] - m["n"]).abs() / m["n"]
    assert (err <= 0.15).all()
    assert (err <= 0.05).mean() >= 0.95


@pytest.mark.parametrize("scale", SCALES)
def test_latency_quantiles_within_rank_error(spark, scale):
    root = data_root(scale)
    durations = duck(root).sql("""
        SELECT endpoint, CAST(timezone('UTC', ts) AS DATE) AS day, duration_ms
        FROM (SELECT DISTINCT ON (request_id) * FROM requests) WHERE duration_ms IS NOT NULL
        """).df()
    durations["day"] = pd.to_datetime(durations["day"]).dt.date
    groups = {k: sorted(g["duration_ms"].tolist()) for k, g in durations.groupby(["endpoint", "day"])}
    got = usage.approx_latency_quantiles(spark, root).collect()
    assert len(got) == len(groups)
    for r in got:
        values = groups[(r.endpoint, r.day)]
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert v in values
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            target = math.ceil(q * n)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (r, q, v, lo, hi, target)


@pytest.mark.parametrize("scale", SCALES)
def test_heavy_tenants_within_bounds(spark, scale):
    root = data_root(scale)
    exact = duck(root).sql("""
        WITH r AS (SELECT DISTINCT ON (request_id) * FROM requests WHERE tenant_id IS NOT NULL),
        d AS (SELECT CAST(timezone('UTC', ts) AS DATE) AS day, tenant_id FROM r),
        c AS (SELECT day, tenant_id, count(*) AS n FROM d GROUP BY day, tenant_id)
        SELECT day, tenant_id, n, sum(n) OVER (PARTITION BY day) AS total FROM c""").df()
    exact["day"] = pd.to_datetime(exact["day"]).dt.date
    exact["share"] = exact["n"] / exact["total"]
    got = {(r.day, r.tenant_id): r.est_requests
           for r in usage.approx_heavy_tenants(spark, root).collect()}
    for r in exact.itertuples():
        key = (r.day, r.tenant_id)
        if r.share >= 0.01:
            assert key in got, r
        if r.share < 0.009:
            assert key not in got, r
        if key in got:
            assert abs(got[key] - r.n) <= 0.001 * r.total, r


def _expected_merge(rows: pd.DataFrame, edits: pd.DataFrame) -> tuple[pd.DataFrame, set]:
    """The merged table without fresh versions, and the edit ids that applied."""
    edits = edits.drop_duplicates()
    edits = edits[edits["op"].isin(["update", "insert", "delete"])]
    current = rows.dropna(subset=["version"]).groupby("number")["version"].max()
    competing = edits[edits["op"].isin(["update", "delete"])].copy()
    competing["current"] = competing["number"].map(current)
    matching = competing[competing["read_version"].notna()
                         & (competing["read_version"] == competing["current"])]
    winners = matching.sort_values(["seq", "edit_id"]).groupby("number").head(1)
    existing = set(rows["number"].dropna())
    inserts = edits[(edits["op"] == "insert") & ~edits["number"].isin(existing)]
    first_inserts = inserts.sort_values(["seq", "edit_id"]).groupby("number").head(1)
    out = rows.copy()
    out["_changed"] = False
    for w in winners.itertuples():
        hit = out["number"] == w.number
        if w.op == "delete":
            out = out[~hit]
            continue
        for c in ("tenant_id", "content", "amount"):
            value = getattr(w, c)
            if pd.notna(value):
                out.loc[hit, c] = value
        out.loc[hit, "_changed"] = True
    added = pd.DataFrame({
        "number": first_inserts["number"], "tenant_id": first_inserts["tenant_id"],
        "shard_id": first_inserts["shard_id"], "content": first_inserts["content"],
        "status": None, "amount": first_inserts["amount"], "c1": None, "c2": 0,
        "_changed": True})
    applied = set(winners["edit_id"]) | set(first_inserts["edit_id"])
    if added.empty:
        return out.reset_index(drop=True), applied
    return pd.concat([out, added.astype(out[added.columns].dtypes.to_dict(), errors="ignore")],
                     ignore_index=True), applied


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NA:
        return None
    if isinstance(v, float):
        return round(v, 6)
    if hasattr(v, "item"):
        return v.item()
    return v
