"""Header CSV folders: the feature table as the model job, or any CSV reader, reads it.

A folder holds one table only. A new table is written beside it and then takes
its place: the old folder moves to ``_replaced`` in the same parent folder, for
its owner to expire, and the new one gets the name. A run stopped before the
switch leaves the old table in place; one stopped within it is completed by the
next read or write. Nulls are written as empty fields and read back as NULL;
doubles are written in their shortest exact text, so they survive the round trip.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from intensiva.operators.features import FEATURE_TABLE_COLUMNS
from intensiva.sources.versioned import committed_folders, move_folder, path_exists, version_name

_TYPES = {"bigint": T.LongType(), "int": T.IntegerType(), "double": T.DoubleType()}

FEATURE_TABLE_SCHEMA = T.StructType([
    T.StructField(name, _TYPES[dtype], True) for name, dtype in FEATURE_TABLE_COLUMNS])

_CSV_OPTIONS = {"header": "true", "nullValue": "", "emptyValue": "", "escape": '"'}


def _aside(table_dir: str, place: str) -> str:
    parent, name = os.path.split(table_dir.rstrip("/"))
    return os.path.join(parent, place, name)


def _finish_switch(spark: SparkSession, table_dir: str) -> None:
    """Puts a table back in its place if a run was stopped while switching folders."""
    if path_exists(spark, table_dir):
        return
    for place in ("_written", "_replaced"):
        complete = committed_folders(spark, _aside(table_dir, place))
        if complete:
            move_folder(spark, complete[-1], table_dir)
            return


def write_csv_folder(df: DataFrame, table_dir: str) -> None:
    """Write ``df`` as a header CSV folder in place of the table that is there."""
    spark = df.sparkSession
    _finish_switch(spark, table_dir)
    version = version_name()
    written = os.path.join(_aside(table_dir, "_written"), version)
    df.write.options(**_CSV_OPTIONS).csv(written)
    if path_exists(spark, table_dir):
        move_folder(spark, table_dir, os.path.join(_aside(table_dir, "_replaced"), version))
    move_folder(spark, written, table_dir)


def read_csv_folder(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder under a declared schema."""
    _finish_switch(spark, table_dir)
    return spark.read.options(mode="FAILFAST", **_CSV_OPTIONS).schema(schema).csv(table_dir)


def read_feature_csv(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the feature table back under its declared 25-column schema."""
    return read_csv_folder(spark, table_dir, FEATURE_TABLE_SCHEMA)
