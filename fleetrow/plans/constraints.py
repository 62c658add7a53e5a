"""Constraint jobs: keys, check rules, references and column profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrow.operators import constraints as k
from fleetrow.plans.common import load

STATUS_VALUES = ["OPEN", "CLOSED", "PENDING", "VOID", "ARCHIVED"]


def key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Row numbers carried by more than one row, and rows without a number."""
    return k.key_violations(load(spark, root, "tenant_rows"), ["number"])


KEY_VIOLATIONS_SQL = """
SELECT number, count(*) AS rows FROM tenant_rows GROUP BY number HAVING count(*) > 1
"""


def filtered_unique_violations(spark: SparkSession, root: str) -> DataFrame:
    """Positive key ordinals shared by several columns of one index, on every shard."""
    return k.filtered_unique_violations(
        load(spark, root, "catalog_index_columns"),
        ["shard_id", "object_id", "index_id", "key_ordinal"], F.col("key_ordinal") > 0)


FILTERED_UNIQUE_VIOLATIONS_SQL = """
SELECT shard_id, object_id, index_id, key_ordinal, count(*) AS rows
FROM catalog_index_columns WHERE key_ordinal > 0
GROUP BY ALL HAVING count(*) > 1
"""


def tenant_row_rules():
    content = F.col("content")
    return [("content_max_length", F.length(content) <= 2000),
            ("content_not_null", content.isNotNull()),
            ("status_max_length", F.length(F.col("status")) <= 8)]


def column_violations(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking a not-null or maximum-length rule, with every rule each breaks."""
    return k.rule_violations(load(spark, root, "tenant_rows"), tenant_row_rules(), ["number"])


COLUMN_VIOLATIONS_SQL = """
SELECT number, failed FROM (
  SELECT number,
         list_filter([CASE WHEN length(content) > 2000 THEN 'content_max_length' END,
                      CASE WHEN content IS NULL THEN 'content_not_null' END,
                      CASE WHEN length(status) > 8 THEN 'status_max_length' END],
                     lambda x: x IS NOT NULL) AS failed
  FROM tenant_rows)
WHERE len(failed) > 0
"""


def check_rules():
    return [("amount_non_negative", F.col("amount") >= 0),
            ("c2_known", F.col("c2").isin(0, 1, 2)),
            ("status_known", F.col("status").isin(*STATUS_VALUES))]


def check_constraint_report(spark: SparkSession, root: str, since=None) -> DataFrame:
    """Checked and failed rows per rule, and which rules may be trusted afterwards."""
    since_cond = None if since is None else F.col("updated_at") >= F.lit(since)
    return k.rule_report(load(spark, root, "tenant_rows"), check_rules(), since_cond)


CHECK_CONSTRAINT_REPORT_SQL = """
WITH c AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE amount < 0) AS f1,
         count(*) FILTER (WHERE c2 NOT IN (0, 1, 2)) AS f2,
         count(*) FILTER (WHERE status NOT IN ('OPEN', 'CLOSED', 'PENDING', 'VOID', 'ARCHIVED'))
           AS f3
  FROM tenant_rows)
SELECT 'amount_non_negative' AS rule, n AS checked_rows, f1 AS failed_rows, f1 = 0 AS trusted FROM c
UNION ALL SELECT 'c2_known', n, f2, f2 = 0 FROM c
UNION ALL SELECT 'status_known', n, f3, f3 = 0 FROM c
"""


def foreign_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Child keys with no parent: rows and requests of unknown tenants, edits of unknown rows."""
    rows = load(spark, root, "tenant_rows")
    tenants = load(spark, root, "tenants")
    edits = load(spark, root, "row_edits").where(F.col("op").isin("update", "delete"))
    return (k.orphans(rows, "tenant_id", tenants, "tenant_id", "tenant_rows.tenant_id")
            .unionByName(k.orphans(load(spark, root, "requests"), "tenant_id", tenants,
                                   "tenant_id", "requests.tenant_id"))
            .unionByName(k.orphans(edits, "number", rows, "number", "row_edits.number")))


FOREIGN_KEY_VIOLATIONS_SQL = """
SELECT 'tenant_rows.tenant_id' AS child, tenant_id AS child_key, count(*) AS orphan_rows
FROM tenant_rows WHERE tenant_id IS NOT NULL
  AND tenant_id NOT IN (SELECT tenant_id FROM tenants WHERE tenant_id IS NOT NULL)
GROUP BY tenant_id
UNION ALL
SELECT 'requests.tenant_id', tenant_id, count(*) FROM requests WHERE tenant_id IS NOT NULL
  AND tenant_id NOT IN (SELECT tenant_id FROM tenants WHERE tenant_id IS NOT NULL)
GROUP BY tenant_id
UNION ALL
SELECT 'row_edits.number', number, count(*) FROM row_edits
WHERE op IN ('update', 'delete') AND number IS NOT NULL
  AND number NOT IN (SELECT number FROM tenant_rows WHERE number IS NOT NULL)
GROUP BY number
"""


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Type, null count and longest value of every column of the shared table."""
    return k.column_profile(load(spark, root, "tenant_rows"))


COLUMN_PROFILE_SQL = """
WITH t AS (SELECT * FROM tenant_rows), n AS (SELECT count(*) AS rows FROM t)
SELECT 'number' AS column_name, 1 AS position, 'bigint' AS data_type,
       count(*) FILTER (WHERE number IS NULL) AS null_count, CAST(NULL AS INTEGER) AS max_length,
       (SELECT rows FROM n) AS rows FROM t
UNION ALL SELECT 'tenant_id', 2, 'bigint', count(*) FILTER (WHERE tenant_id IS NULL), NULL,
       (SELECT rows FROM n) FROM t
UNION ALL SELECT 'shard_id', 3, 'bigint', count(*) FILTER (WHERE shard_id IS NULL), NULL,
       (SELECT rows FROM n) FROM t
UNION ALL SELECT 'row_guid', 4, 'string', count(*) FILTER (WHERE row_guid IS NULL),
       max(length(row_guid)), (SELECT rows FROM n) FROM t
UNION ALL SELECT 'content', 5, 'string', count(*) FILTER (WHERE content IS NULL),
       max(length(content)), (SELECT rows FROM n) FROM t
UNION ALL SELECT 'status', 6, 'string', count(*) FILTER (WHERE status IS NULL),
       max(length(status)), (SELECT rows FROM n) FROM t
UNION ALL SELECT 'amount', 7, 'double', count(*) FILTER (WHERE amount IS NULL), NULL,
       (SELECT rows FROM n) FROM t
UNION ALL SELECT 'c1', 8, 'int', count(*) FILTER (WHERE c1 IS NULL), NULL,
       (SELECT rows FROM n) FROM t
UNION ALL SELECT 'c2', 9, 'int', count(*) FILTER (WHERE c2 IS NULL), NULL,
       (SELECT rows FROM n) FROM t
UNION ALL SELECT 'version', 10, 'bigint', count(*) FILTER (WHERE version IS NULL), NULL,
       (SELECT rows FROM n) FROM t
UNION ALL SELECT 'version_bytes', 11, 'binary', count(*) FILTER (WHERE version_bytes IS NULL),
       max(octet_length(version_bytes)), (SELECT rows FROM n) FROM t
UNION ALL SELECT 'updated_at', 12, 'timestamp', count(*) FILTER (WHERE updated_at IS NULL), NULL,
       (SELECT rows FROM n) FROM t
"""


def desired_index_rules(df: DataFrame) -> DataFrame:
    """Rule breaches of the desired-index table: one row per (row_id, rule)."""
    ix = [F.lower("schema_name").alias("_s"), F.lower("object_name").alias("_o"),
          F.lower("index_name").alias("_i")]
    d = df.select("*", *ix, F.lower("column_name").alias("_c"))
    dup_col = d.groupBy("_s", "_o", "_i", "_c").agg(F.count(F.lit(1)).alias("_n_col"))
    dup_ord = d.where(F.col("key_ordinal") > 0).groupBy("_s", "_o", "_i", "key_ordinal") \
        .agg(F.count(F.lit(1)).alias("_n_ord"))
    j = d.join(dup_col, ["_s", "_o", "_i", "_c"], "left") \
        .join(dup_ord, ["_s", "_o", "_i", "key_ordinal"], "left")
    rules = [
        ("duplicate_column", F.col("_n_col") > 1),
        ("negative_ordinal", F.col("key_ordinal") < 0),
        ("duplicate_ordinal", (F.col("key_ordinal") > 0) & (F.col("_n_ord") > 1)),
        ("included_with_ordinal", F.col("is_included") & (F.col("key_ordinal") != 0)),
        ("key_without_ordinal", ~F.col("is_included") & (F.col("key_ordinal") == 0)),
    ]
    broken = F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n))
                                       for n, c in rules]))
    return j.select("row_id", F.explode(broken).alias("rule"))


def desired_index_validation(spark: SparkSession, root: str) -> DataFrame:
    """Check the desired-index table against its own keys and rules."""
    return desired_index_rules(load(spark, root, "desired_indexes"))


DESIRED_INDEX_VALIDATION_SQL = """
WITH d AS (
  SELECT *, lower(schema_name) AS s, lower(object_name) AS o, lower(index_name) AS i,
         lower(column_name) AS c FROM desired_indexes),
f AS (
  SELECT row_id,
         count(*) OVER (PARTITION BY s, o, i, c) > 1 AS duplicate_column,
         key_ordinal < 0 AS negative_ordinal,
         key_ordinal > 0 AND count(*) OVER (PARTITION BY s, o, i, key_ordinal) > 1
           AS duplicate_ordinal,
         is_included AND key_ordinal <> 0 AS included_with_ordinal,
         NOT is_included AND key_ordinal = 0 AS key_without_ordinal
  FROM d)
SELECT row_id, 'duplicate_column' AS rule FROM f WHERE duplicate_column
UNION ALL SELECT row_id, 'negative_ordinal' FROM f WHERE negative_ordinal
UNION ALL SELECT row_id, 'duplicate_ordinal' FROM f WHERE duplicate_ordinal
UNION ALL SELECT row_id, 'included_with_ordinal' FROM f WHERE included_with_ordinal
UNION ALL SELECT row_id, 'key_without_ordinal' FROM f WHERE key_without_ordinal
"""
