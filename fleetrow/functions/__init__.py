"""Column expressions shared by the jobs (all JVM-side built-ins)."""

from fleetrow.functions.columns import (
    any_flag, bucket_of, bytes_to_version, filler_text, first_non_null_flag,
    null_default, qualified_name, quote_name, replace_marked_block, utc_day,
    version_hex, version_to_bytes,
)

__all__ = [
    "any_flag", "bucket_of", "bytes_to_version", "filler_text", "first_non_null_flag",
    "null_default", "qualified_name", "quote_name", "replace_marked_block", "utc_day",
    "version_hex", "version_to_bytes",
]
