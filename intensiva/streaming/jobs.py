"""Streaming jobs over the ordered clinical feeds.

Each feed (a folder of Parquet files) is read with Structured Streaming
under its declared schema. The jobs below run until the feed is drained
(``availableNow``), keep their progress and operator state in a
checkpoint folder, and resume from it when restarted, so a stopped run
finishes with the same tables as an uninterrupted one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intensiva.functions.timeparse import parse_time_text
from intensiva.operators.cohorts import SID
from intensiva.operators.features import first_labs, first_vitals, lab_statistics
from intensiva.operators.quality import feed_lateness_by_hour
from intensiva.session import work_path
from intensiva.sources.schemas import RAW_SCHEMAS, TIME_TEXT_COLUMNS
from intensiva.streaming.tables import append_batch, read_appended, read_keyed, upsert


def read_raw_feed(spark: SparkSession, data_dir: str, name: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A clinical table as delivered, as a stream: ``<name>`` or ``<name>.parquet``
    inside ``data_dir``, each a file or a folder of part files."""
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{data_dir}/{{{name},{name}.parquet}}")


def read_feed(spark: SparkSession, data_dir: str, name: str,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """A clinical table as a stream, under the declared schema, with time texts parsed."""
    stream = read_raw_feed(spark, data_dir, name, max_files_per_trigger)
    times = TIME_TEXT_COLUMNS.get(name, {})
    return stream.withColumns({c: parse_time_text(c, form) for c, form in times.items()})


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _paths(spark, data_dir, name, out_dir):
    base = out_dir or work_path(spark, data_dir, "streams", name)
    return os.path.join(base, "table"), os.path.join(base, "checkpoint")


# ---------------------------------------------------------------- deduplicating ingest

def ingest_deduplicated(spark: SparkSession, data_dir: str, name: str, key: list[str],
                        out_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the first delivery of every ``key``: the one with the smallest ``row_ord``.

    Spark's state holds that delivery per key, so a batch touches only its own
    keys, whatever came before. Null keys equal each other. A later file with
    smaller positions gives the same table as a feed in order.
    """
    rest = [f.name for f in RAW_SCHEMAS[name].fields if f.name not in key]
    rest.sort(key=lambda c: c != "row_ord")  # structs compare by their first field first

    def first_delivery(feed: DataFrame) -> DataFrame:
        first = feed.groupBy(*key).agg(F.min(F.struct(*rest)).alias("_first"))
        return first.select(*[F.col(f.name if f.name in key else f"_first.{f.name}").alias(f.name)
                              for f in RAW_SCHEMAS[name].fields])

    return maintain_keyed(spark, data_dir, f"ingest_{name}", name, first_delivery, key, out_dir,
                          max_files_per_trigger)


def stream_ingest_labevents(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Deduplicated lab results: the first delivery of every ``labevent_id``."""
    return ingest_deduplicated(spark, data_dir, "labevents", ["labevent_id"], out_dir,
                               max_files_per_trigger)


def stream_ingest_chartevents(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Deduplicated bedside readings: a replay equals an earlier row in every
    column but ``row_ord``."""
    key = [f.name for f in RAW_SCHEMAS["chartevents"].fields if f.name != "row_ord"]
    return ingest_deduplicated(spark, data_dir, "chartevents", key, out_dir,
                               max_files_per_trigger)


# ---------------------------------------------------------------- per-patient state

def maintain_keyed(spark: SparkSession, data_dir: str, name: str, feed: str, aggregate,
                   key: str | list[str], out_dir: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep a keyed aggregate of a feed current in a keyed table.

    ``aggregate`` turns the feed stream into a ``groupBy(key)`` aggregation;
    Spark keeps its per-key state across micro-batches in the checkpoint,
    emits the keys each batch changed (update mode) with their complete
    values, and each batch records them; the table's current row per key
    is the newest one (see :mod:`intensiva.streaming.tables`).
    """
    table, checkpoint = _paths(spark, data_dir, name, out_dir)
    stream = aggregate(read_feed(spark, data_dir, feed, max_files_per_trigger))
    schema = stream.schema

    def write_batch(updates: DataFrame, batch_id: int) -> None:
        upsert(updates, table, key, batch_id)

    _run(stream.writeStream.outputMode("update").foreachBatch(write_batch), checkpoint)
    return read_keyed(spark, table, schema, key)


def maintain_per_patient(spark: SparkSession, data_dir: str, name: str, feed: str,
                         aggregate, out_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep a per-patient aggregate of a feed current, keyed by ``subject_id``."""
    return maintain_keyed(spark, data_dir, name, feed, aggregate, SID, out_dir,
                          max_files_per_trigger)


def stream_first_labs(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """First lactate, creatinine and total bilirubin per patient, kept current."""
    return maintain_per_patient(spark, data_dir, "first_labs", "labevents",
                                first_labs, out_dir, max_files_per_trigger)


def stream_first_vitals(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """First heart rate and respiratory rate per patient, kept current."""
    return maintain_per_patient(spark, data_dir, "first_vitals", "chartevents",
                                first_vitals, out_dir, max_files_per_trigger)


def stream_lab_statistics(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-patient lab variance, last minus first value and count, kept current."""
    return maintain_per_patient(spark, data_dir, "lab_statistics", "labevents",
                                lab_statistics, out_dir, max_files_per_trigger)


def stream_feed_lateness_by_hour(spark: SparkSession, data_dir: str,
                                out_dir: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Readings stored per hour of storage and those stored over an hour after
    charting, kept current while the chart feed arrives.

    No watermark is set, so a reading that arrives late is still counted in
    its hour; the state holds one entry per hour of storage, which grows
    with the feed's time span, not with its rows.
    """
    return maintain_keyed(spark, data_dir, "feed_lateness_by_hour", "chartevents",
                          feed_lateness_by_hour, "hour_start", out_dir, max_files_per_trigger)


# ---------------------------------------------------------------- joined feeds

def stream_icu_deaths(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Patients who died in the ICU, while admissions and stays arrive as two feeds.

    A stream-stream inner join on (subject_id, hadm_id) keeps unmatched rows
    of either feed in its state until their partner arrives, in any order;
    newly found patients are appended once.
    """
    table, checkpoint = _paths(spark, data_dir, "icu_deaths", out_dir)
    adm = (read_feed(spark, data_dir, "admissions", max_files_per_trigger)
           .where(F.col("deathtime").isNotNull())
           .select(F.col(SID).alias("a_sid"), F.col("hadm_id").alias("a_hadm"), "deathtime"))
    stays = (read_feed(spark, data_dir, "icustays", max_files_per_trigger)
             .where(F.col("intime").isNotNull() & F.col("outtime").isNotNull())
             .select(SID, "hadm_id", "intime", "outtime"))
    found = stays.join(adm, (F.col(SID) == F.col("a_sid")) & (F.col("hadm_id") == F.col("a_hadm"))
                       & F.col("deathtime").between(F.col("intime"), F.col("outtime")))
    schema = found.select(SID).schema

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        seen = read_appended(spark, table, schema, before=batch_id)
        append_batch(batch.select(SID).distinct().join(seen, SID, "left_anti"), table, batch_id)

    _run(found.select(SID).writeStream.foreachBatch(write_batch), checkpoint)
    return read_appended(spark, table, schema)
