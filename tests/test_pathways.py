"""Ways into the ICU, through its units and back, worked out by hand on made-up rows."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import functions as F

from intensiva.operators import model as M
from intensiva.operators import courses, pathways, pathways_sql
from intensiva.plans import clinical
from intensiva.plans import model as plans
from tests.builders import typed_table
from tests.conftest import TABLES, assert_same_rows, data_root


def day(n: float) -> str:
    return str(dt.datetime(2150, 1, 1) + dt.timedelta(days=n))


def admission(patient, hadm, start, end, died=0, order=None):
    return {"subject_id": patient, "hadm_id": hadm, "admittime": day(start), "dischtime": day(end),
            "hospital_expire_flag": died, "row_ord": order or hadm, "admission_type": "x"}


def stay(patient, hadm, number, unit, start, end):
    return {"subject_id": patient, "hadm_id": hadm, "stay_id": number, "first_careunit": unit, "last_careunit": "-",
            "intime": day(start), "outtime": day(end), "row_ord": number}


def test_newest_lab_before_each_entry(spark):
    stays = typed_table(spark, "icustays", [stay(1, 10, 100, "A", 5, 6), stay(1, 10, 101, "A", 9, 10), stay(2, 20, 200, "A", 1, 2)])

    def lab(event, when, value, order, item=7):
        return {"labevent_id": event, "subject_id": 1, "itemid": item, "charttime": dt.datetime.fromisoformat(day(when)),
                "storetime": dt.datetime.fromisoformat(day(when)), "valuenum": value, "row_ord": order}

    labs = typed_table(spark, "labevents", [
        lab(1, 1, 1.0, 1), lab(2, 4, 2.0, 2), lab(3, 4, 3.0, 3), lab(3, 4, 3.0, 9), lab(4, 5, 4.0, 4), lab(5, 8, None, 5),
        lab(6, 0, 6.0, 6, item=8), lab(7, 9.5, 7.0, 7)])
    got = {(r.stay_id, r.itemid): (r.valuenum, r.hours_before) for r in pathways.last_labs_before_icu(stays, labs).collect()}
    # the result at the moment of the first entry counts for the second one only
    assert got == {(100, 7): (3.0, 24.0), (100, 8): (6.0, 120.0), (101, 7): (4.0, 96.0), (101, 8): (6.0, 216.0)}


def test_a_longer_timeline_is_cut_into_more_ranges(spark, monkeypatch):
    monkeypatch.setattr(courses, "RANGE_EVENTS", 100)
    readings = [{"subject_id": n % 7, "itemid": n, "charttime": dt.datetime.fromisoformat(day(n // 7))} for n in range(3000)]
    tables = {name: typed_table(spark, name, []) for name in (
        "patients", "admissions", "icustays", "prescriptions", "procedureevents", "labevents")}
    events = courses.patient_event_timeline(**tables, chartevents=typed_table(spark, "chartevents", readings * 2))
    sizes = [r["count"] for r in events.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 3000
    assert max(sizes) <= 300


def test_next_admission_after_a_discharge(spark):
    rows = [admission(1, 10, 0, 5), admission(1, 10, 0, 5, order=99), admission(1, 12, 35, 40), admission(1, 11, 35, 36),
            admission(1, 13, 4, 90, died=1), admission(2, 20, 9, 8), admission(3, 30, 9, 8), admission(3, 31, 50, 60)]
    got = pathways.hospital_readmissions(
        typed_table(spark, "admissions", rows), typed_table(spark, "icustays", [stay(1, 11, 1, "A", 35, 36)]))
    assert {r.hadm_id: tuple(r)[2:] for r in got.collect()} == {
        10: (11, 30.0, 1, 1), 11: (None, None, 0, 0), 12: (None, None, 0, 0), 20: (None, None, 0, 0), 30: (31, 42.0, 0, 0),
        31: (None, None, 0, 0)}


def test_units_lead_to_death_or_survival(spark):
    admissions = typed_table(spark, "admissions", [
        admission(1, 10, 0, 9), admission(2, 20, 0, 9, died=1), admission(3, 30, 0, 9), admission(3, 30, 0, 9, order=99)])
    stays = typed_table(spark, "icustays", [
        stay(1, 10, 1, "A", 0, 2), stay(1, 10, 2, "B", 2, 3), stay(2, 20, 3, "A", 1, 5), stay(3, 30, 4, "B", 0, 3),
        stay(3, 30, 5, "A", 4, 4), stay(9, 90, 6, "A", 0, 5)])
    got = pathways.care_unit_paths(pathways.unit_transitions(admissions, stays))
    # A: 3 days on average, then B or death alike; B: 2 days, then survival
    assert {r.careunit: tuple(r)[1:] for r in got.collect()} == {"A": (2, 4.0, 0.5), "B": (2, 2.0, 0.0)}
    none = pathways.care_unit_paths(pathways.unit_transitions(admissions, stays.limit(0)))
    assert none.count() == 0


@pytest.mark.parametrize("job,sql", [(clinical.last_labs_before_icu, pathways_sql.LAST_LABS_BEFORE_ICU_SQL),
                                     (clinical.hospital_readmissions, pathways_sql.HOSPITAL_READMISSIONS_SQL)])
def test_odd_tables_match_reference_sql(spark, job, sql):
    folder = os.path.join(data_root(), "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables")
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    assert_same_rows(job(spark, folder), con.execute(sql).df())


def test_first_day_model_holds_out_whole_patients(spark, sample_dir):
    scored = plans.train_first_day_model(spark, sample_dir).toPandas()
    assert scored["probability"].between(0, 1).all() and set(scored["died"]) == {0, 1}
    assert ((scored["probability"] > 0.5) == (scored["prediction"] == 1)).all()
    rows = spark.createDataFrame([(p, n) for p in range(41) for n in range(p % 4 + 1)], "subject_id long, stay_id long")
    split = plans.patient_split(rows).toPandas()
    sides = split.groupby("subject_id")["test"].agg(["min", "max"])
    assert (sides["min"] == sides["max"]).all() and sides["min"].sum() == 13 and len(split) == rows.count()


def test_a_changed_stage_of_a_stored_model_is_noticed(spark, tmp_path):
    table = spark.createDataFrame([(i, i % 2, float(i % 7 + i % 2)) for i in range(40)], "subject_id long, target int, a double")
    fit = M.fit_model(table, ["a"])
    plans.check_stored_model(plans.save_model(spark, fit, str(tmp_path / "same")), fit, table)
    stages = fit.pipeline.stages
    scorer = SQLTransformer(statement=stages[-1].getStatement().replace(repr(fit.intercept), repr(fit.intercept + 0.1)))
    other = M.LinearModel(fit.prep, fit.coefficients, fit.intercept, PipelineModel(stages=[*stages[:-1], scorer]))
    with pytest.raises(RuntimeError, match="differ"):
        plans.check_stored_model(plans.save_model(spark, other, str(tmp_path / "other")), fit, table)
