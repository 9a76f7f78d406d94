"""Ingest: declared schemas in, typed tables and a quarantine table out.

Every table is read under its declared schema (a missing table or column
is an error that names it), time texts are parsed value by value, and the
typed tables are written as committed versions for later jobs, with every
other column and the ``row_ord`` feed position unchanged. Unparsable time
texts stay in their rows as NULL and are listed, with the raw text, in a
quarantine table written beside the typed tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from intensiva.operators.quality import ingest_report, quarantine_bad_times
from intensiva.sources.catalog import clinical_tables
from intensiva.sources.schemas import TABLE_NAMES
from intensiva.sources.versioned import read_latest, write_version


def ingest(spark: SparkSession, data_dir: str, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Write typed tables and the quarantine table below ``out_dir`` and return
    the per-table report (rows read, unparsable time texts)."""
    tables = clinical_tables(spark, data_dir, fmt)
    for name in TABLE_NAMES:
        write_version(tables.typed(name), os.path.join(out_dir, name))
    write_version(quarantine_bad_times(tables), os.path.join(out_dir, "_quarantine"))
    write_version(ingest_report(tables).coalesce(1), os.path.join(out_dir, "_ingest_report"))
    return read_latest(spark, os.path.join(out_dir, "_ingest_report"))


def typed_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """A typed table written by :func:`ingest`."""
    return read_latest(spark, os.path.join(out_dir, name))
