"""Usage, quota and service-quality jobs over the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetrow.operators import usage as u
from fleetrow.plans.common import load
from fleetrow.runtime import new_run_dir
from fleetrow.sources.snapshots import write_snapshot

REQUEST_COLUMNS = ["request_id", "tenant_id", "shard_id", "session_id", "ts", "received_at",
                   "endpoint", "status_code", "duration_ms", "units"]


def dedupe_requests(spark: SparkSession, root: str) -> DataFrame:
    """Remove repeated deliveries and write the log partitioned by UTC day of event time."""
    requests = load(spark, root, "requests")
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = f"{new_run_dir(spark, 'dedupe_requests')}/requests"
    write_snapshot(u.dedupe_for_storage(requests, n), path, partition_by=["day"])
    return spark.read.parquet(path).select(*REQUEST_COLUMNS)


DEDUPE_REQUESTS_SQL = "SELECT DISTINCT * FROM requests"


def tenant_daily_usage(spark: SparkSession, root: str) -> DataFrame:
    """Requests, units, errors and service time per tenant and UTC day."""
    return u.daily_usage(load(spark, root, "requests"))


TENANT_DAILY_USAGE_SQL = """
SELECT tenant_id, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS requests,
       CAST(sum(units) AS BIGINT) AS units,
       count(*) FILTER (WHERE status_code BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (WHERE status_code >= 500) AS server_errors,
       CAST(sum(duration_ms) AS BIGINT) AS duration_ms
FROM (SELECT DISTINCT * FROM requests) WHERE tenant_id IS NOT NULL
GROUP BY ALL
"""


def rate_limit(spark: SparkSession, root: str) -> DataFrame:
    """Each request with its tenant's cumulative units that day and whether it is over quota."""
    return u.rate_limited(load(spark, root, "requests"), load(spark, root, "tenants"))


RATE_LIMIT_SQL = """
WITH r AS (SELECT DISTINCT * FROM requests WHERE tenant_id IS NOT NULL),
q AS (SELECT DISTINCT tenant_id, daily_quota FROM tenants),
c AS (
  SELECT request_id, tenant_id, CAST(timezone('UTC', ts) AS DATE) AS day,
         CAST(sum(units) OVER (PARTITION BY tenant_id, CAST(timezone('UTC', ts) AS DATE)
                               ORDER BY ts, request_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
           AS cumulative_units
  FROM r)
SELECT c.request_id, c.tenant_id, c.day, c.cumulative_units,
       coalesce(q.daily_quota IS NOT NULL AND c.cumulative_units > q.daily_quota, false)
         AS over_quota
FROM c LEFT JOIN q USING (tenant_id)
"""


def quota_breaches(spark: SparkSession, root: str) -> DataFrame:
    """Tenant-days over their daily quota, with the excess and the requests beyond it."""
    return u.quota_breaches(load(spark, root, "requests"), load(spark, root, "tenants"))


QUOTA_BREACHES_SQL = """
WITH r AS (SELECT DISTINCT * FROM requests WHERE tenant_id IS NOT NULL),
q AS (SELECT DISTINCT tenant_id, daily_quota FROM tenants WHERE daily_quota IS NOT NULL),
c AS (
  SELECT tenant_id, CAST(timezone('UTC', ts) AS DATE) AS day, units,
         sum(units) OVER (PARTITION BY tenant_id, CAST(timezone('UTC', ts) AS DATE)
                          ORDER BY ts, request_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
  FROM r)
SELECT c.tenant_id, c.day, CAST(sum(c.units) AS BIGINT) AS units, q.daily_quota,
       CAST(sum(c.units) - q.daily_quota AS BIGINT) AS excess,
       count(*) FILTER (WHERE c.cum > q.daily_quota) AS over_requests
FROM c JOIN q USING (tenant_id)
GROUP BY c.tenant_id, c.day, q.daily_quota
HAVING sum(c.units) > q.daily_quota
"""


def shard_utilisation(spark: SparkSession, root: str) -> DataFrame:
    """Daily load of every shard against its capacity, with distinct tenants served."""
    return u.shard_utilisation(load(spark, root, "requests"), load(spark, root, "shards"))


SHARD_UTILISATION_SQL = """
WITH g AS (
  SELECT shard_id, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS requests,
         CAST(sum(units) AS BIGINT) AS units, count(DISTINCT tenant_id) AS tenants
  FROM (SELECT DISTINCT * FROM requests) GROUP BY ALL)
SELECT g.*, s.capacity_units, g.units / s.capacity_units AS utilisation
FROM g LEFT JOIN shards s USING (shard_id)
"""


def tenant_error_rates(spark: SparkSession, root: str) -> DataFrame:
    """Server-error and throttling rates per tenant and endpoint."""
    return u.error_rates(load(spark, root, "requests"))


TENANT_ERROR_RATES_SQL = """
SELECT tenant_id, endpoint, count(*) AS requests,
       count(*) FILTER (WHERE status_code >= 500) AS server_errors,
       count(*) FILTER (WHERE status_code = 429) AS throttled,
       (count(*) FILTER (WHERE status_code >= 500)) / count(*) AS error_rate,
       (count(*) FILTER (WHERE status_code = 429)) / count(*) AS throttle_rate
FROM (SELECT DISTINCT * FROM requests) WHERE tenant_id IS NOT NULL
GROUP BY ALL
"""


def late_arrivals(spark: SparkSession, root: str, delay_seconds: int = 3600) -> DataFrame:
    """Requests arriving later than the streaming delay allows, per event day."""
    return u.late_arrivals(load(spark, root, "requests"), delay_seconds)


LATE_ARRIVALS_SQL = """
WITH r AS (
  SELECT CAST(timezone('UTC', ts) AS DATE) AS day, units,
         epoch_us(received_at) - epoch_us(ts) AS lag_us
  FROM (SELECT DISTINCT * FROM requests))
SELECT day, count(*) AS requests, count(*) FILTER (WHERE lag_us > 3600000000) AS late_requests,
       CAST(coalesce(sum(units) FILTER (WHERE lag_us > 3600000000), 0) AS BIGINT) AS late_units,
       CAST(floor(max(lag_us) / 1000000) AS BIGINT) AS max_delay_seconds
FROM r GROUP BY day
"""


def usage_concentration(spark: SparkSession, root: str, share: float = 0.8) -> DataFrame:
    """Tenants ranked by units with cumulative share, and the head carrying ``share``."""
    return u.usage_concentration(load(spark, root, "requests"), share)


USAGE_CONCENTRATION_SQL = """
WITH t AS (
  SELECT tenant_id, count(*) AS requests, CAST(sum(units) AS BIGINT) AS units
  FROM (SELECT DISTINCT * FROM requests) WHERE tenant_id IS NOT NULL GROUP BY tenant_id),
r AS (
  SELECT *, row_number() OVER (ORDER BY units DESC, tenant_id) AS rank,
         sum(units) OVER (ORDER BY units DESC, tenant_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         sum(units) OVER () AS total
  FROM t)
SELECT tenant_id, requests, units, rank, cum / total AS cumulative_share,
       (cum - units) / total < 0.8 AS in_head
FROM r
"""


def noisy_neighbours(spark: SparkSession, root: str, share: float = 0.15) -> DataFrame:
    """Tenants above ``share`` of their shard's daily units."""
    return u.noisy_neighbours(load(spark, root, "requests"), share)


NOISY_NEIGHBOURS_SQL = """
WITH r AS (SELECT DISTINCT * FROM requests),
p AS (
  SELECT shard_id, CAST(timezone('UTC', ts) AS DATE) AS day, tenant_id,
         CAST(sum(units) AS BIGINT) AS units
  FROM r GROUP BY ALL),
s AS (SELECT shard_id, day, CAST(sum(units) AS BIGINT) AS shard_units FROM p GROUP BY ALL)
SELECT p.shard_id, p.day, p.tenant_id, p.units, s.shard_units, p.units / s.shard_units AS share
FROM p JOIN s USING (shard_id, day)
WHERE p.tenant_id IS NOT NULL AND p.units / s.shard_units > 0.15
"""


def approx_distinct_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct sessions per tenant and day."""
    return u.approx_distinct_sessions(load(spark, root, "requests"))


def approx_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50, p95 and p99 service time per endpoint and day."""
    return u.approx_latency_quantiles(load(spark, root, "requests"))


def approx_heavy_tenants(spark: SparkSession, root: str) -> DataFrame:
    """Per day, tenants sending at least 1% of requests."""
    return u.heavy_tenants(load(spark, root, "requests"))
