"""Declared schemas of the fleet's tables and a schema-checked reader.

Tables are stored as Parquet, one folder or file per table, under a root
folder: ``<root>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetrow.sources.file_tables import FileTable, file_table_written
from fleetrow.sources.register import check_not_expired

# Declared column lists of every table, in stored order.
TABLE_SCHEMAS: dict[str, str] = {
    "shards": "shard_id bigint, jurisdiction string, host_name string, "
              "capacity_units int, opened_at timestamp, is_active boolean",
    "tenants": "tenant_id bigint, tenant_name string, home_shard bigint, "
               "jurisdiction string, plan string, daily_quota int, status string, "
               "created_at timestamp, erase_requested_at timestamp",
    "tenant_rows": "number bigint, tenant_id bigint, shard_id bigint, row_guid string, "
                   "content string, status string, amount double, c1 int, c2 int, "
                   "version bigint, version_bytes binary, updated_at timestamp",
    "requests": "request_id bigint, tenant_id bigint, shard_id bigint, session_id smallint, "
                "ts timestamp, received_at timestamp, endpoint string, status_code smallint, "
                "duration_ms int, units int",
    "sessions": "shard_id bigint, session_id smallint, tenant_id bigint, read_all boolean, "
                "login_name string, refreshed_at timestamp",
    "session_log": "event_id bigint, shard_id bigint, session_id smallint, login_name string, "
                   "event_type string, ts timestamp, tenant_id bigint, is_reader boolean, "
                   "is_owner boolean, is_admin boolean",
    "row_edits": "edit_id bigint, seq bigint, op string, number bigint, tenant_id bigint, "
                 "read_version bigint, content string, amount double, shard_id bigint, "
                 "session_id smallint, author string, submitted_at timestamp",
    "desired_indexes": "row_id bigint, schema_name string, object_name string, "
                       "index_name string, column_name string, key_ordinal int, "
                       "is_descending boolean, is_included boolean",
    "catalog_objects": "shard_id bigint, object_id int, schema_name string, object_name string, "
                       "is_system boolean, column_names array<string>",
    "catalog_indexes": "shard_id bigint, object_id int, index_id int, index_name string, "
                       "index_type int, is_unique boolean, is_primary_key boolean, "
                       "is_unique_constraint boolean",
    "catalog_index_columns": "shard_id bigint, object_id int, index_id int, "
                             "index_column_id int, column_id int, key_ordinal int, "
                             "is_descending boolean, is_included boolean",
    "index_proposals": "proposal_id bigint, shard_id bigint, action string, schema_name string, "
                       "object_name string, index_name string, new_index_name string, "
                       "key_columns array<string>, descending array<boolean>, "
                       "included_columns array<string>, proposed_at timestamp, "
                       "proposed_by string",
    "snapshots": "snapshot_id bigint, shard_id bigint, written_at timestamp, "
                 "expired_at timestamp",
    "snapshot_rows": "snapshot_id bigint, number bigint, tenant_id bigint",
    "erasures": "erasure_id bigint, tenant_id bigint, requested_at timestamp, "
                "erased_at timestamp",
    "pages": "page_id bigint, url string, html string",
}


class SchemaMismatch(ValueError):
    """A stored table does not have its declared columns and types."""


def declared_schema(name: str) -> StructType:
    return StructType.fromDDL(TABLE_SCHEMAS[name])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(actual: StructType, declared: StructType, what: str = "table") -> None:
    """Raise SchemaMismatch unless names, order and types agree (nullability aside)."""
    got = [(f.name, f.dataType.simpleString()) for f in actual.fields]
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    if got != want:
        raise SchemaMismatch(f"{what}: stored columns {got} differ from declared {want}")


def read_table(spark: SparkSession, root: str, name: str, strict: bool = False) -> DataFrame:
    """Read a table, plain or stored as a list of files, with its declared schema.

    With ``strict`` the stored Parquet schema is compared with the declared
    one first, and any difference raises SchemaMismatch.
    """
    path = table_path(root, name)
    schema = declared_schema(name)
    if file_table_written(spark, path):
        return FileTable.open(spark, path, schema).read()
    check_not_expired(spark, path)
    if strict:
        check_schema(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schema).parquet(path)
