"""Sinks for streaming jobs that survive restarts without loss or repeats.

* Append tables: every micro-batch writes its rows as a committed version
  of its own ``batch=<id>`` folder. A batch replayed after a failure writes
  a newer version with the same rows, and readers take the newest committed
  version of each batch, so no row is lost or read twice.
* Keyed tables: every micro-batch writes only the keys it updated, as an
  append batch. Updates carry complete values (not increments), so a key's
  current row is its row from the newest batch, and replaying a batch
  leaves the same table. Every few batches the merged table is written as
  a compacted snapshot covering all batches up to it; readers start from
  the newest committed snapshot and merge the later batches by key with an
  aggregate (no batch rewrites the whole table).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from intensiva.sources.versioned import (
    committed_versions, list_subfolders, write_version)

_BATCH = "batch="
_SNAPSHOT = "snapshot="
# batches between two compacted snapshots of a keyed table
COMPACT_EVERY = 16


def append_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write one micro-batch of an append table."""
    write_version(df, f"{table_dir.rstrip('/')}/{_BATCH}{batch_id:012d}")


def read_appended(spark: SparkSession, table_dir: str, schema: T.StructType,
                  before: int | None = None) -> DataFrame:
    """All committed batches of an append table (only those below ``before``)."""
    paths = []
    for folder in list_subfolders(spark, table_dir, _BATCH):
        batch_id = int(folder.rsplit(_BATCH, 1)[-1])
        if before is not None and batch_id >= before:
            continue
        versions = committed_versions(spark, folder)
        if versions:
            paths.append(versions[-1])
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def _newest_committed(spark: SparkSession, folder: str) -> str | None:
    versions = committed_versions(spark, folder)
    return versions[-1] if versions else None


def read_keyed(spark: SparkSession, table_dir: str, schema: T.StructType,
               key: str | list[str]) -> DataFrame:
    """The current row of every key: the newest committed snapshot merged
    with the batches after it, the newest batch winning (empty before the
    first batch)."""
    snap_id, parts = -1, []
    for folder in reversed(list_subfolders(spark, table_dir, _SNAPSHOT)):
        path = _newest_committed(spark, folder)
        if path:
            snap_id = int(folder.rsplit(_SNAPSHOT, 1)[-1])
            parts.append(spark.read.schema(schema).parquet(path)
                         .withColumn("_batch", F.lit(snap_id)))
            break
    for folder in list_subfolders(spark, table_dir, _BATCH):
        batch_id = int(folder.rsplit(_BATCH, 1)[-1])
        path = _newest_committed(spark, folder) if batch_id > snap_id else None
        if path:
            parts.append(spark.read.schema(schema).parquet(path)
                         .withColumn("_batch", F.lit(batch_id)))
    if not parts:
        return spark.createDataFrame([], schema)
    rows = reduce(DataFrame.unionByName, parts)
    keys = [key] if isinstance(key, str) else key
    values = [c for c in schema.names if c not in keys]
    # one row per key and batch, so the aggregate holds few rows per key
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in values]), F.col("_batch")).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values]).select(
        *schema.names)


def upsert(updates: DataFrame, table_dir: str, key: str | list[str], batch_id: int,
           compact_every: int = COMPACT_EVERY) -> None:
    """Record the updated keys of one micro-batch; compact every few batches."""
    append_batch(updates, table_dir, batch_id)
    if (batch_id + 1) % compact_every == 0:
        merged = read_keyed(updates.sparkSession, table_dir, updates.schema, key)
        write_version(merged, f"{table_dir.rstrip('/')}/{_SNAPSHOT}{batch_id:012d}")
