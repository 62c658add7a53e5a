"""fleetrow: Spark DataFrame jobs for large multi-tenant tables.

Row-level security driven by a session table, row versions with optimistic
concurrency, online schema change, constraint validation, desired-state index
drift across a fleet of shards, and tenant operations (usage, quotas,
erasure, residency, routing), in batch and Structured Streaming form.

Row security here is a transformation applied by jobs, not a storage
boundary: anyone who can read the Parquet files directly bypasses it.
"""

__version__ = "0.1.0"
