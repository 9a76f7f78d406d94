"""Small typed clinical tables built from tuples, for tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from intensiva.sources.catalog import type_table
from intensiva.sources.schemas import RAW_SCHEMAS


def raw_table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A raw table with the declared schema; missing fields are NULL."""
    schema = RAW_SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def typed_table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return type_table(name, raw_table(spark, name, rows))
