"""Time parsing, display formatting and the stay histogram."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from intensiva.functions.text import two_decimals
from intensiva.functions.timeparse import parse_date_text, parse_datetime_text, whole_days
from intensiva.operators import summaries
from intensiva.operators.summaries import icu_los_histogram
from tests.builders import typed_table


def test_only_exact_real_instants_parse(spark):
    texts = ["2101-01-01 00:00:00", "2101-02-30 00:00:00", "2101-01-01 24:00:00",
             "2101-01-01 23:59:60", " 2101-01-01 00:00:00", "2101-1-1 00:00:00", "",
             "not a date", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_datetime_text("t")).collect()]
    assert got[0] == dt.datetime(2101, 1, 1)
    assert got[1:] == [None] * (len(texts) - 1)
    dates = spark.createDataFrame([("2150-02-30",), ("2150-02-28",), ("unknown",)], "t string")
    assert [r[0] for r in dates.select(parse_date_text("t")).collect()] == [
        None, dt.datetime(2150, 2, 28), None]


def test_whole_days_floor_negative(spark):
    df = spark.createDataFrame([("2101-01-02 00:00:00", "2101-01-01 12:00:00")], "a string, b string")
    assert df.select(whole_days(parse_datetime_text("a"), parse_datetime_text("b"))).first()[0] == -1


def test_two_decimals_round_the_binary_value_half_even(spark):
    df = spark.createDataFrame([(0.125,), (2.675,), (6.1224489,), (None,)], "x double")
    assert [r[0] for r in df.select(two_decimals("x")).collect()] == ["0.12", "2.67", "6.12", None]


def test_histogram_edges_and_empty_bins(spark):
    df = spark.createDataFrame([(0.0,), (10.0,), (None,)], "icu_los double")
    rows = sorted(icu_los_histogram(df).collect())
    assert len(rows) == 30
    assert [r["n"] for r in rows] == [1] + [0] * 28 + [1]
    single = spark.createDataFrame([(2.0,), (2.0,)], "icu_los double")
    rows = sorted(icu_los_histogram(single).collect())
    assert sum(r["n"] for r in rows) == 2 and rows[0]["lower"] == 1.5
    empty = spark.createDataFrame([(None,)], "icu_los double")
    assert icu_los_histogram(empty).count() == 0


def test_stay_los_by_careunit_counts_each_stay_once(spark):
    # made-up stays: a replayed stay, a death at the exact exit time and a
    # stay whose exit time is missing
    adm = typed_table(spark, "admissions", [
        {"subject_id": 1, "hadm_id": 10, "deathtime": "2101-01-04 00:00:00", "row_ord": 1},
        {"subject_id": 2, "hadm_id": 20, "deathtime": None, "row_ord": 2},
    ])
    stays = typed_table(spark, "icustays", [
        {"subject_id": 1, "hadm_id": 10, "stay_id": 100, "first_careunit": "A",
         "intime": "2101-01-01 00:00:00", "outtime": "2101-01-04 00:00:00", "row_ord": 1},
        {"subject_id": 1, "hadm_id": 10, "stay_id": 100, "first_careunit": "A",
         "intime": "2101-01-01 00:00:00", "outtime": "2101-01-04 00:00:00", "row_ord": 2},
        {"subject_id": 2, "hadm_id": 20, "stay_id": 200, "first_careunit": "A",
         "intime": "2101-02-01 00:00:00", "outtime": "2101-02-02 00:00:00", "row_ord": 3},
        {"subject_id": 2, "hadm_id": 20, "stay_id": 201, "first_careunit": "B",
         "intime": "2101-02-03 00:00:00", "outtime": None, "row_ord": 4},
    ])
    rows = {r["first_careunit"]: r for r in summaries.stay_los_by_careunit(adm, stays).collect()}
    a, b = rows["A"], rows["B"]
    assert (a["stays"], a["patients"], a["icu_deaths"]) == (2, 2, 1)
    assert a["mean_icu_days"] == 2.0 and a["median_icu_days"] == 2.0
    assert a["mortality_pct"] == 50.0
    assert (b["stays"], b["patients"], b["icu_deaths"]) == (1, 1, 0)
    assert b["mean_icu_days"] is None and b["median_icu_days"] is None
