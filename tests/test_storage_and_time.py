"""Tables in part files and as CSV, versions, durations across clock changes, and medians of any size."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from intensiva.functions.quantiles import exact_median
from intensiva.functions.timeparse import fractional_hours, parse_date_text, parse_datetime_text
from intensiva.plans import clinical
from intensiva.sources import csv_io, versioned
from intensiva.sources.catalog import MissingInputError, read_raw
from intensiva.streaming import jobs

from tests.conftest import TABLES


@pytest.fixture(scope="module")
def parts_dir(spark, tiny_dir, tmp_path_factory):
    """The sample tables, each as a folder of three part files."""
    folder = str(tmp_path_factory.mktemp("parts"))
    for name in TABLES:
        spark.read.parquet(f"{tiny_dir}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("stream,batch", [
    (jobs.stream_first_labs, clinical.first_labs), (jobs.stream_first_vitals, clinical.first_vitals),
    (jobs.stream_lab_statistics, clinical.lab_statistics), (jobs.stream_icu_deaths, clinical.icu_deaths),
    (jobs.stream_feed_lateness_by_hour, clinical.feed_lateness_by_hour)], ids=lambda f: f.__name__)
def test_streams_read_part_files(spark, parts_dir, tiny_dir, stream, batch):
    got, want = stream(spark, parts_dir), batch(spark, tiny_dir)
    rounded = [F.round(c, 6).alias(c) if t == "double" else F.col(c) for c, t in want.dtypes]
    got, want = got.select(*rounded), want.select(*rounded)
    assert want.count() > 0
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_ingest_streams_read_part_files(spark, parts_dir, tiny_dir):
    for stream, name, key in ((jobs.stream_ingest_labevents, "labevents", ["labevent_id"]),):
        assert stream(spark, parts_dir).count() == read_raw(spark, tiny_dir, name).select(*key).distinct().count()


def test_durations_ignore_clock_changes(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.createDataFrame([
            ("2150-03-08 02:30:00", "2150-03-08 03:30:00"), ("2150-11-01 00:30:00", "2150-11-01 02:30:00"),
            ("2150-03-09 00:00:00", "2150-03-07 12:00:00")], "a string, b string")
        hours = [r[0] for r in rows.select(fractional_hours(parse_datetime_text("a"), parse_datetime_text("b"))).collect()]
        assert hours == [1.0, 2.0, -36.0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_time_texts_with_a_line_break_are_invalid(spark):
    row = spark.createDataFrame([("2150-01-01 00:00:00\n", "2150-01-01\n")], "a string, b string")
    assert tuple(row.select(parse_datetime_text("a"), parse_date_text("b")).first()) == (None, None)


def test_medians_of_many_keys_and_of_a_hot_value(spark):
    many = spark.range(36_000).select((F.col("id") % 12_000).alias("k"), (F.col("id") / 3).alias("v"))
    got = exact_median(many, "k", "v")
    assert got.count() == 12_000
    assert got.where("abs(median - (k + 12000) / 3) > 1e-9 or n != 3").count() == 0
    values = [0.0] * 12_001 + [float(v) for v in range(1, 8001)]
    hot = spark.createDataFrame([(v,) for v in values], "v double")
    assert exact_median(hot, None, "v").first().median == np.median(values)
    assert exact_median(hot.where("v > 0"), None, "v").first().median == 4000.5
    assert exact_median(hot.where("v < 0"), None, "v").count() == 0


def test_a_plain_read_never_mixes_versions(spark, tmp_path):
    table = str(tmp_path / "table")
    first = versioned.write_version(spark.range(3), table)
    versioned.write_version(spark.range(5), table)
    assert versioned.read_latest(spark, table).count() == 5
    assert all(name.startswith("_") for name in os.listdir(table))
    with pytest.raises(ValueError):
        versioned.discard_uncommitted(spark, first)
    assert len(versioned.committed_versions(spark, table)) == 2


def test_csv_tables_without_a_feed_position_keep_their_order(spark, tiny_dir, tmp_path):
    stays = read_raw(spark, tiny_dir, "icustays").orderBy("row_ord")
    stays.drop("row_ord").coalesce(1).write.option("header", True).csv(str(tmp_path / "icustays.csv"))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        got = read_raw(spark, str(tmp_path), "icustays", "csv").orderBy("row_ord").select("stay_id").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert [r.stay_id for r in got] == [r.stay_id for r in stays.select("stay_id").collect()]


def test_csv_rows_get_their_feed_position_where_they_are_read(spark, tiny_dir, tmp_path):
    read_raw(spark, tiny_dir, "icustays").drop("row_ord").write.option("header", True).csv(str(tmp_path / "icustays.csv"))
    most = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a table of many gigabytes
    try:
        plan = read_raw(spark, str(tmp_path), "icustays", "csv")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", most)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_a_csv_folder_holds_the_newest_table_only(spark, tmp_path):
    table = str(tmp_path / "out" / "table")
    schema = "id long, value double, note string"
    csv_io.write_csv_folder(spark.createDataFrame([(1, 0.1, "a"), (2, None, None)], schema), table)
    csv_io.write_csv_folder(spark.createDataFrame([(3, 1 / 3, 'b "c", d')], schema), table)
    plain = spark.read.csv(table, header=True, escape='"')
    assert [tuple(r) for r in plain.collect()] == [("3", repr(1 / 3), 'b "c", d')]
    assert pd.concat(pd.read_csv(f) for f in (tmp_path / "out" / "table").glob("*.csv"))["id"].tolist() == [3]
    got = csv_io.read_csv_folder(spark, table, spark.createDataFrame([], schema).schema)
    assert [tuple(r) for r in got.collect()] == [(3, 1 / 3, 'b "c", d')]


@pytest.mark.parametrize("moves", [0, 1, 2])
def test_a_csv_write_stopped_midway_leaves_a_whole_table(spark, tmp_path, monkeypatch, moves):
    table, schema = str(tmp_path / "table"), "id long"
    rows = [spark.createDataFrame([(n,)], schema) for n in range(3)]
    csv_io.write_csv_folder(rows[0], table)
    done, move = [], csv_io.move_folder

    def stops(*args):
        if len(done) == moves:
            raise KeyboardInterrupt
        done.append(move(*args))

    with monkeypatch.context() as patch:
        patch.setattr(csv_io, "move_folder", stops)
        if moves < 2:
            with pytest.raises(KeyboardInterrupt):
                csv_io.write_csv_folder(rows[1], table)
        else:
            csv_io.write_csv_folder(rows[1], table)
    read = lambda: [r.id for r in csv_io.read_csv_folder(spark, table, rows[0].schema).collect()]
    assert read() == [0 if moves == 0 else 1]
    csv_io.write_csv_folder(rows[2], table)
    assert read() == [2]


def test_csv_files_name_their_own_columns(spark, tmp_path):
    folder = tmp_path / "patients.csv"
    folder.mkdir()
    (folder / "a.csv").write_text("subject_id,gender,anchor_age,anchor_year,anchor_year_group,dod\n1,F,40,2150,g,\n")
    (folder / "b.csv").write_text('dod,"anchor_year_group",anchor_year,anchor_age,gender,subject_id\n2151-01-01,h,2151,50,M,2\n')
    (folder / "empty.csv").write_text("")
    got = {r.subject_id: (r.gender, r.anchor_age, r.dod) for r in read_raw(spark, str(tmp_path), "patients", "csv").collect()}
    assert got == {1: ("F", 40, None), 2: ("M", 50, "2151-01-01")}
    (folder / "c.csv").write_text("subject_id,gender\n3,F\n")
    with pytest.raises(MissingInputError, match="c.csv"):
        read_raw(spark, str(tmp_path), "patients", "csv")
