"""Row-level security driven by a session-rights table.

A session ``(shard_id, session_id)`` may read a row of the shared table when
the row is on the session's shard and either the session may read all rows
or the row's tenant equals the session's tenant. A null ``read_all`` counts
as false and a null tenant on either side matches nothing, so rows without a
tenant are seen only by read-all sessions; a session with no rights row sees
nothing.

Row security here is a transformation that jobs apply; it is not a storage
boundary. Anyone who can read the Parquet files directly bypasses it.

The OR in the rule is never evaluated as a join condition (that would be a
nested-loop join): ordinary sessions join on (shard, tenant) and read-all
sessions join on shard alone, and the fact table is aggregated to
(shard, tenant) counts before either join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetrow.functions.columns import any_flag, first_non_null_flag, utc_day, null_default
from fleetrow.operators.scans import global_scan
from fleetrow.operators.usage import distinct_requests

SESSION_KEY = ["shard_id", "session_id"]
SESSION_COLUMNS = ["shard_id", "session_id", "tenant_id", "read_all", "login_name",
                   "refreshed_at"]


class StaleSessionError(PermissionError):
    """The session's rights were last set by a different login."""


class SessionRangeError(ValueError):
    """Session ids would not fit a smallint."""


def _rights(sessions: DataFrame) -> DataFrame:
    return sessions.select(
        "shard_id", "session_id", "tenant_id",
        F.coalesce(F.col("read_all"), F.lit(False)).alias("read_all"))


def rows_per_tenant(rows: DataFrame) -> DataFrame:
    """Row counts per (shard_id, tenant_id); null tenants form one group per shard.

    Partial aggregation happens before the shuffle, so a hot tenant costs
    one partial count per input split, not a hot task.
    """
    return rows.groupBy("shard_id", "tenant_id").agg(F.count(F.lit(1)).alias("rows"))


def visible_row_counts(sessions: DataFrame, rows: DataFrame) -> DataFrame:
    """For every session, how many rows of ``rows`` it may read (0 when none)."""
    per_tenant = rows_per_tenant(rows)
    per_shard = per_tenant.groupBy("shard_id").agg(F.sum("rows").alias("shard_rows"))
    rights = _rights(sessions)
    own = per_tenant.where(F.col("tenant_id").isNotNull()) \
        .withColumnRenamed("rows", "tenant_rows")
    joined = (rights.join(own, ["shard_id", "tenant_id"], "left")
              .join(per_shard, ["shard_id"], "left"))
    visible = F.when(F.col("read_all"), F.coalesce("shard_rows", F.lit(0))) \
        .otherwise(F.coalesce("tenant_rows", F.lit(0)))
    return joined.select("shard_id", "session_id", visible.cast("long").alias("visible_rows"))


def tenant_reach(sessions: DataFrame, rows: DataFrame) -> DataFrame:
    """Per session, each tenant whose rows it can read and how many, and whether via read-all."""
    per_tenant = rows_per_tenant(rows)
    rights = _rights(sessions)
    ordinary = (rights.where(~F.col("read_all") & F.col("tenant_id").isNotNull())
                .join(per_tenant, ["shard_id", "tenant_id"])
                .select("shard_id", "session_id", "tenant_id", "rows",
                        F.lit(False).alias("via_read_all")))
    readers = (rights.where(F.col("read_all")).select("shard_id", "session_id")
               .join(per_tenant, ["shard_id"])
               .select("shard_id", "session_id", "tenant_id", "rows",
                       F.lit(True).alias("via_read_all")))
    return ordinary.unionByName(readers).select(
        "shard_id", "session_id", "tenant_id", F.col("rows").cast("long").alias("rows"),
        "via_read_all")


def session_rights(sessions: DataFrame, shard_id: int, session_id: int):
    """The one rights row of a session, or None. Keys are unique, so this is bounded."""
    found = (sessions.where((F.col("shard_id") == F.lit(shard_id))
                            & (F.col("session_id") == F.lit(session_id)))
             .select("tenant_id", "read_all", "login_name").limit(1).collect())
    return found[0] if found else None


def rows_for_session(rows: DataFrame, sessions: DataFrame, shard_id: int, session_id: int,
                     login_name: str | None = None) -> DataFrame:
    """The rows one session may read, each stored row exactly once.

    The session's rights are fetched first and turned into literal filters,
    which reach the Parquet scan as pushed filters. With ``login_name`` the
    job fails when the session was last refreshed by another login (or never),
    so a reused session id never leaks someone else's rights.
    """
    right = session_rights(sessions, shard_id, session_id)
    if login_name is not None and (right is None or right["login_name"] != login_name):
        raise StaleSessionError(
            f"session {shard_id}/{session_id} does not belong to login {login_name!r}")
    if right is None:
        return rows.where(F.lit(False))
    on_shard = F.col("shard_id") == F.lit(shard_id)
    if right["read_all"]:
        return rows.where(on_shard)
    if right["tenant_id"] is None:
        return rows.where(F.lit(False))
    return rows.where(on_shard & (F.col("tenant_id") == F.lit(right["tenant_id"])))


def empty_session_table(shards: DataFrame, n: int = 32767, start: int = 1) -> DataFrame:
    """One rights row per shard and session id ``start .. start + n - 1``, no rights granted.

    Ids are generated per shard with ``sequence``/``explode`` (no join), and
    shard rows are spread over tasks first so each task explodes a few shards.
    """
    last = start + n - 1
    if start < 0 or n < 0 or last > 32767:
        raise SessionRangeError(f"session ids {start}..{last} do not fit a smallint")
    ids = shards.select("shard_id").distinct()
    spread = ids.repartition(int(shards.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                             "shard_id")
    session_ids = F.explode(F.sequence(F.lit(start), F.lit(max(last, start))))
    table = spread.select("shard_id", session_ids.alias("session_id")) \
        .withColumn("session_id", F.col("session_id").cast("smallint"))
    if n == 0:
        table = table.where(F.lit(False))
    return table.select(
        "shard_id", "session_id",
        F.lit(False).alias("read_all"),
        F.lit(None).cast("bigint").alias("tenant_id"),
        F.lit(None).cast("string").alias("login_name"),
        F.lit(None).cast("timestamp").alias("refreshed_at"),
    )


def latest_refreshes(log: DataFrame, keys=("shard_id", "session_id")) -> DataFrame:
    """The latest 'refresh' event per key by (ts, event_id), as a struct column ``r``.

    An aggregate, not a window: repeated log rows do not change a maximum,
    and a busy key costs one partial aggregate per split.
    """
    refreshes = log.where(F.col("event_type") == F.lit("refresh"))
    payload = F.struct("event_id", "tenant_id", "login_name", "ts",
                       "is_reader", "is_owner", "is_admin")
    return refreshes.groupBy(*keys).agg(
        F.max_by(payload, F.struct("ts", "event_id")).alias("r"))


def refresh_sessions(sessions: DataFrame, log: DataFrame, mode: str = "first_non_null") -> DataFrame:
    """Apply each session's latest logged refresh when it is newer than the stored one.

    The refreshed session takes the refresh's tenant, login and time, and
    read-all from the role flags: the first non-null of reader, owner, admin
    (``first_non_null``) or whether any is true (``any``). Re-running over
    the same log changes nothing.
    """
    latest = latest_refreshes(log).select(
        *SESSION_KEY,
        F.col("r.tenant_id").alias("_tenant"), F.col("r.login_name").alias("_login"),
        F.col("r.ts").alias("_ts"),
        read_all_rule_from("r", mode).alias("_read_all"))
    joined = sessions.join(latest, SESSION_KEY, "left")
    take = F.col("_ts").isNotNull() & (F.col("refreshed_at").isNull()
                                       | (F.col("refreshed_at") < F.col("_ts")))
    return joined.select(
        "shard_id", "session_id",
        F.when(take, F.col("_tenant")).otherwise(F.col("tenant_id")).alias("tenant_id"),
        F.when(take, F.col("_read_all")).otherwise(F.col("read_all")).alias("read_all"),
        F.when(take, F.col("_login")).otherwise(F.col("login_name")).alias("login_name"),
        F.when(take, F.col("_ts")).otherwise(F.col("refreshed_at")).alias("refreshed_at"),
    )


def read_all_rule_from(struct_col: str, mode: str):
    flags = [f"{struct_col}.is_reader", f"{struct_col}.is_owner", f"{struct_col}.is_admin"]
    if mode == "first_non_null":
        return first_non_null_flag(*flags)
    if mode == "any":
        return any_flag(*flags)
    raise ValueError(f"unknown mode {mode!r}; use 'first_non_null' or 'any'")


def login_role_flags(log: DataFrame) -> DataFrame:
    """Per login, the role flags of its latest refresh and the read-all right under both rules."""
    latest = latest_refreshes(log, keys=("login_name",))
    return latest.select(
        "login_name",
        F.col("r.event_id").alias("event_id"),
        F.col("r.is_reader").alias("is_reader"),
        F.col("r.is_owner").alias("is_owner"),
        F.col("r.is_admin").alias("is_admin"),
        read_all_rule_from("r", "first_non_null").alias("read_all_first"),
        read_all_rule_from("r", "any").alias("read_all_any"),
    )


def role_gated_counts(log: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows readable under a role-only rule: a reader sees its whole shard, others nothing."""
    latest = latest_refreshes(log, keys=("shard_id", "login_name")).select(
        "shard_id", "login_name", F.col("r.is_reader").alias("is_member"))
    per_shard = rows.groupBy("shard_id").agg(F.count(F.lit(1)).alias("shard_rows"))
    return latest.join(per_shard, ["shard_id"], "left").select(
        "shard_id", "login_name", "is_member",
        F.when(F.col("is_member"), F.coalesce("shard_rows", F.lit(0)))
        .otherwise(F.lit(0)).cast("long").alias("visible_rows"))


def governing_refreshes(log: DataFrame) -> DataFrame:
    """For each login, the refresh that set its session's rights: the latest at or before it.

    An as-of join within (shard_id, session_id) by event time. A reused
    session id can carry a huge history, so the history is cut by UTC day:
    a window finds the latest refresh earlier the same day, and a small table
    of each day's last refresh supplies the carry-over from earlier days.
    """
    refreshes = log.where(F.col("event_type") == F.lit("refresh")).select(
        *SESSION_KEY, "ts", "event_id", "login_name")
    logins = log.where(F.col("event_type") == F.lit("login")) \
        .dropDuplicates(["event_id"]) \
        .select(*SESSION_KEY, "ts", "event_id", "login_name")
    ref_struct = F.struct(F.col("event_id").alias("ref_id"), F.col("login_name").alias("ref_by"))
    events = (refreshes.select(*SESSION_KEY, "ts", F.lit(0).alias("kind"), "event_id",
                               "login_name", ref_struct.alias("ref"))
              .unionByName(logins.select(*SESSION_KEY, "ts", F.lit(1).alias("kind"), "event_id",
                                         "login_name", F.lit(None).cast(
                                             "struct<ref_id:bigint,ref_by:string>").alias("ref")))
              .withColumn("day", utc_day("ts")))
    same_day = (Window.partitionBy(*SESSION_KEY, "day").orderBy("ts", "kind", "event_id")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    within = events.withColumn("same_day_ref", F.last("ref", ignorenulls=True).over(same_day)) \
        .where(F.col("kind") == 1)
    day_last = refreshes.withColumn("day", utc_day("ts")).groupBy(*SESSION_KEY, "day").agg(
        F.max_by(ref_struct, F.struct("ts", "event_id")).alias("day_ref"))
    login_days = logins.select(*SESSION_KEY, utc_day("ts").alias("day")).distinct()
    days = login_days.join(day_last.select(*SESSION_KEY, "day"), [*SESSION_KEY, "day"], "full")
    earlier = (Window.partitionBy(*SESSION_KEY).orderBy("day")
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = (days.join(day_last, [*SESSION_KEY, "day"], "left")
             .withColumn("carry_ref", F.last("day_ref", ignorenulls=True).over(earlier))
             .select(*SESSION_KEY, "day", "carry_ref"))
    resolved = within.join(carry, [*SESSION_KEY, "day"], "left")
    ref = F.coalesce(F.col("same_day_ref"), F.col("carry_ref"))
    return resolved.select(
        "event_id", "shard_id", "session_id", "login_name",
        ref.getField("ref_id").alias("refresh_event_id"),
        ref.getField("ref_by").alias("refreshed_by"))


def stale_sessions(log: DataFrame) -> DataFrame:
    """Every login with its governing refresh and a status: own, inherited or no_refresh."""
    g = governing_refreshes(log)
    status = (F.when(F.col("refresh_event_id").isNull(), F.lit("no_refresh"))
              .when(F.col("refreshed_by") != F.col("login_name"), F.lit("inherited"))
              .otherwise(F.lit("own")))
    return g.withColumn("status", status)


def batch_verdicts(edits: DataFrame, violation, extra_hidden=None) -> DataFrame:
    """Label edits per session batch: a batch with any violation blocks the rest.

    The per-batch flag is an aggregate joined back, not a window, so one
    busy session does not hold its whole batch in one window buffer.
    """
    flagged = edits.withColumn("_violates", violation)
    if extra_hidden is not None:
        flagged = flagged.withColumn("_hidden", extra_hidden)
    else:
        flagged = flagged.withColumn("_hidden", F.lit(False))
    live = flagged.where(~F.col("_hidden"))
    # One row per session after a partial aggregate; broadcast back when small, so a
    # session holding most of the edits is never gathered into one task.
    bad = live.groupBy(*SESSION_KEY).agg(F.max(F.col("_violates").cast("int")).alias("_bad"))
    out = flagged.join(bad, SESSION_KEY, "left")
    verdict = (F.when(F.col("_hidden"), F.lit("hidden"))
               .when(F.col("_violates"), F.lit("violation"))
               .when(F.col("_bad") == 1, F.lit("blocked")))
    return out.withColumn("_verdict", verdict).drop("_bad")


def check_inserts(edits: DataFrame, sessions: DataFrame) -> DataFrame:
    """Insert edits with their session's rights and a verdict: inserted, blocked or violation."""
    inserts = edits.where(F.col("op") == F.lit("insert")).dropDuplicates(["edit_id"])
    rights = sessions.select(*SESSION_KEY, F.col("tenant_id").alias("_s_tenant"),
                             null_default("read_all", False, "boolean").alias("_s_read_all"),
                             F.lit(True).alias("_s_exists"))
    j = inserts.join(rights, SESSION_KEY, "left")
    violates = (F.col("_s_exists").isNull()
                | (~F.coalesce(F.col("_s_read_all"), F.lit(False))
                   & (F.col("tenant_id").isNull() | F.col("_s_tenant").isNull()
                      | (F.col("tenant_id") != F.col("_s_tenant")))))
    out = batch_verdicts(j, violates)
    return out.withColumn("verdict", F.coalesce(F.col("_verdict"), F.lit("inserted")))


def check_updates(edits: DataFrame, sessions: DataFrame, rows: DataFrame) -> DataFrame:
    """Update edits with a verdict: hidden, violation, blocked or updated.

    An edit is hidden when its session can read no row with the edit's
    number; it violates when the new row would be invisible to the session.
    The table is first narrowed to the numbers being edited (a semi join on
    the small edit side) before visibility is tested.
    """
    updates = edits.where(F.col("op") == F.lit("update")).dropDuplicates(["edit_id"])
    rights = sessions.select(*SESSION_KEY, F.col("tenant_id").alias("_s_tenant"),
                             null_default("read_all", False, "boolean").alias("_s_read_all"),
                             F.lit(True).alias("_s_exists"))
    j = updates.join(rights, SESSION_KEY, "left")
    targets = updates.select("number", "shard_id").distinct()
    placed = rows.select("number", "shard_id", F.col("tenant_id").alias("_r_tenant")) \
        .join(targets, ["number", "shard_id"], "left_semi").distinct()
    seen = (j.select("edit_id", "number", "shard_id", "_s_tenant", "_s_read_all")
            .join(placed, ["number", "shard_id"])
            .where(F.col("_s_read_all") | (F.col("_r_tenant") == F.col("_s_tenant")))
            .select("edit_id").distinct().withColumn("_visible", F.lit(True)))
    j = j.join(seen, ["edit_id"], "left")
    hidden = F.col("_visible").isNull()
    violates = (~F.coalesce(F.col("_s_read_all"), F.lit(False))
                & (F.col("tenant_id").isNull() | F.col("_s_tenant").isNull()
                   | (F.col("tenant_id") != F.col("_s_tenant"))))
    out = batch_verdicts(j, violates, hidden)
    return out.withColumn("verdict", F.coalesce(F.col("_verdict"), F.lit("updated")))


_RIGHTS = ["rights_event_id", "rights_login", "rights_tenant", "read_all"]
_MICROS_PER_HOUR = 3_600_000_000


def _refresh_rights(log: DataFrame) -> DataFrame:
    """Every refresh once, with the rights that it sets."""
    return log.where(F.col("event_type") == "refresh").dropDuplicates(["event_id"]).select(
        *SESSION_KEY, "ts", F.col("event_id").alias("rights_event_id"), F.col("login_name").alias("rights_login"),
        F.col("tenant_id").alias("rights_tenant"),
        first_non_null_flag("is_reader", "is_owner", "is_admin").alias("read_all"))


def with_rights_in_force(events: DataFrame, log: DataFrame) -> DataFrame:
    """Add the rights that each event's session had at its ``ts``; null before its first refresh.

    Sessions are cut into hours. An hour starts with the refresh carried over from before,
    and every refresh holds until the next one, so that an event meets exactly one by an
    equi-join on session and hour. Busy session hours can be split by Spark as skewed.
    """
    hour = F.floor(F.unix_micros("ts") / F.lit(_MICROS_PER_HOUR))
    key = [*SESSION_KEY, "_hour"]
    events = events.withColumn("_hour", hour)
    refreshes = _refresh_rights(log).withColumn("_hour", hour)
    rights = F.struct("ts", *_RIGHTS)
    last = refreshes.groupBy(*key).agg(F.max_by(rights, F.struct("ts", "rights_event_id")).alias("_last"))
    earlier = (Window.partitionBy(*SESSION_KEY).orderBy("_hour")
               .rowsBetween(Window.unboundedPreceding, -1))
    carried = events.select(*key).distinct().join(last, key, "full") \
        .withColumn("_carried", F.last("_last", ignorenulls=True).over(earlier)) \
        .where(F.col("_carried").isNotNull()).select(*key, "_carried.*")
    following = Window.partitionBy(*key).orderBy("ts", "rights_event_id")
    spans = refreshes.select(*key, "ts", *_RIGHTS).unionByName(carried) \
        .withColumn("_until", F.lead("ts").over(following)).withColumnRenamed("ts", "_from")
    e, s = events.alias("e"), spans.alias("s")
    met = [F.col(f"e.{c}") == F.col(f"s.{c}") for c in key]
    met += [F.col("e.ts") >= F.col("s._from"),
            F.col("s._until").isNull() | (F.col("e.ts") < F.col("s._until"))]
    return e.join(s, met, "left").select(
        *[F.col(f"e.{c}") for c in events.columns if c != "_hour"], *[F.col(f"s.{c}") for c in _RIGHTS])


def rights_history(log: DataFrame) -> DataFrame:
    """Every login and refresh of each session in order, with the rights in force after it."""
    events = log.where(F.col("event_type").isin("login", "refresh")).dropDuplicates(["event_id"]) \
        .withColumn("_login", F.col("event_type") == "login")
    numbered = global_scan(events, [*SESSION_KEY, "ts", "_login", "event_id"], index_col="_at")
    first = numbered.groupBy(*SESSION_KEY).agg(F.min("_at").alias("_first"))
    steps = numbered.join(first, SESSION_KEY).withColumn("step", F.col("_at") - F.col("_first") + 1)
    columns = ["event_id", *SESSION_KEY, "step", "event_type", "login_name", "ts"]
    logins = with_rights_in_force(steps.where("_login").select(*columns), log) \
        .withColumn("read_all", F.coalesce("read_all", F.lit(False)))
    own = _refresh_rights(log).select(F.col("rights_event_id").alias("event_id"), *_RIGHTS)
    refreshes = steps.where(~F.col("_login")).select(*columns).join(own, ["event_id"])
    return logins.unionByName(refreshes)


def exposed_requests(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Requests served while their session held rights to rows of other tenants, counted.

    A session is exposed when its latest refresh was for another tenant, or for none and
    with the right to read all rows. Counts are made per session first.
    """
    served = distinct_requests(requests.where("session_id is not null and tenant_id is not null"),
                               [*SESSION_KEY, "tenant_id", "ts"])
    group = ["shard_id", "tenant_id", "rights_tenant", "read_all"]
    exposed = (F.col("rights_tenant") != F.col("tenant_id")) | (F.col("rights_tenant").isNull() & F.col("read_all"))
    return with_rights_in_force(served, log).where(exposed) \
        .groupBy(*group, "session_id").agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_ts"),
                                           F.max("ts").alias("last_ts")) \
        .groupBy(*group).agg(F.sum("n").cast("long").alias("requests"), F.count(F.lit(1)).alias("sessions"),
                             F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
