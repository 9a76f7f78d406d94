"""The descriptive jobs on a made-up hospital of six patients, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from intensiva.operators.summaries import DEATH_CLASS_LABELS, SURVIVAL_LABELS
from intensiva.plans import clinical
from intensiva.plans import model as plans
from tests.builders import raw_table


def day(n: float) -> dt.datetime:
    return dt.datetime(2150, 1, 1) + dt.timedelta(days=n)


@pytest.fixture(scope="module")
def hospital(spark, tmp_path_factory):
    """1 dies in the ICU, 2 in hospital after it, 3 within a year; 5 never sees the ICU, 6 not even the hospital."""
    def admission(patient, hadm, start, end, death=None):
        return {"subject_id": patient, "hadm_id": hadm, "admittime": str(day(start)), "dischtime": str(day(end)), "row_ord": hadm,
                "deathtime": death and str(day(death)), "hospital_expire_flag": int(death is not None), "admission_type": "x"}

    def stay(patient, hadm, start, end):
        return {"subject_id": patient, "hadm_id": hadm, "stay_id": 10 * hadm, "intime": str(day(start)), "outtime": str(day(end)),
                "first_careunit": "A", "last_careunit": "A", "row_ord": hadm}

    def procedure(patient, category):
        return {"subject_id": patient, "hadm_id": 0, "starttime": day(1), "endtime": day(2), "itemid": 1,
                "ordercategoryname": category, "value": 1.0, "statusdescription": "x"}

    tables = {
        "patients": [{"subject_id": n, "gender": g, "anchor_age": 60, "anchor_year": 2150, "anchor_year_group": "x",
                      "dod": "2150-04-11" if n == 3 else None} for n, g in enumerate(["M", "F", "F", "M", None, "M"], 1)],
        "admissions": [admission(1, 11, 0, 10, death=3), admission(2, 21, 0, 8, death=7), admission(3, 31, 0, 6),
                       admission(4, 41, 0, 5), admission(4, 42, 50, 52), admission(5, 51, 0, 1)],
        "icustays": [stay(1, 11, 1, 3), stay(2, 21, 2, 5), stay(3, 31, 1, 2), stay(4, 41, 1, 3)],
        "d_icd_diagnoses": [{"icd_code": "A1", "icd_version": 10, "long_title": "x"}],
        "diagnoses_icd": [{"subject_id": 4, "hadm_id": 41, "seq_num": n, "icd_code": code, "icd_version": 10}
                          for n, code in enumerate(["A1", "A1", "B2"])],
        "prescriptions": [{"subject_id": n, "hadm_id": 0, "pharmacy_id": n, "starttime": day(1), "drug": drug}
                          for n, drug in ((1, "NORepinephrine 4 mg"), (5, "Vasopressin"), (2, "Aspirin"))],
        "procedureevents": [procedure(1, "Ventilation"), procedure(3, "Non-Invasive Ventilation"), procedure(2, "Dialysis"),
                            procedure(4, "Imaging"), procedure(4, "Imaging")],
        "labevents": [], "chartevents": [],
    }
    folder = str(tmp_path_factory.mktemp("hospital"))
    for name, rows in tables.items():
        raw_table(spark, name, rows).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(job, spark, folder) -> set[tuple]:
    return {tuple(row) for row in job(spark, folder).collect()}


def test_summaries(spark, hospital):
    assert rows(clinical.icu_overview, spark, hospital) == {(4, 1, 3, 25.0, 2.0)}  # stays of 2, 3, 1 and 2 days
    assert rows(clinical.gender_distribution, spark, hospital) == {("M", 3), ("F", 2)}
    assert rows(clinical.icu_death_counts, spark, hospital) == {(1, 1), (0, 4)}  # patient 4 has two pairs
    assert rows(clinical.icu_death_counts_by_patient, spark, hospital) == {(1, 1), (0, 3)}
    assert rows(clinical.mortality_breakdown, spark, hospital) == {(label, 1) for label in DEATH_CLASS_LABELS}
    assert rows(clinical.overall_survival, spark, hospital) == {(label, 3) for label in SURVIVAL_LABELS.values()}


def test_treatments(spark, hospital):
    def groups(job):
        return {(name.split()[0], *rest) for name, *rest in rows(job, spark, hospital)}

    assert groups(clinical.vasopressor_mortality) == {("Com", 2, 1, 50.0), ("Sem", 3, 0, 0.0)}
    assert groups(clinical.ventilation_mortality) == {("Com", 2, 1, 50.0), ("Sem", 2, 0, 0.0)}
    assert groups(clinical.rrt_mortality) == {("Com", 1, 0, 0.0), ("Sem", 4, 1, 25.0)}


def test_utilization(spark, hospital):
    got = {row.subject_id: tuple(row)[1:] for row in clinical.utilization_features(spark, hospital).collect()}
    assert got[4] == (1, 2.0, 2, 1, 5.0, 2)
    assert got[2] == (1, 3.0, None, 1, 8.0, 1)
    assert got[5] == (None, None, None, None, 1.0, 1)
    assert 6 not in got


def test_report_holds_every_section(spark, hospital):
    got = {(section, label.split()[0] if section in ("vasopressor", "ventilation", "rrt") else label, measure): value
           for section, label, measure, value in rows(clinical.mortality_report, spark, hospital)}
    assert {k[2]: v for k, v in got.items() if k[0] == "overview"} == {
        "patients": 4.0, "deaths": 1.0, "survivors": 3.0, "mortality_pct": 25.0, "mean_icu_days": 2.0}
    assert got["gender", "M", "n"] == 3.0 and got["vasopressor", "Com", "deaths"] == 1.0
    assert got["ventilation", "Sem", "patients"] == 2.0 and got["rrt", "Sem", "mortality_pct"] == 25.0
    assert sum(v for k, v in got.items() if k[0] == "death_class") == 3.0
    assert sum(v for k, v in got.items() if k[0] == "survival") == 6.0


def test_scores_follow_from_the_stored_stages(spark, sample_dir):
    stages = plans.model_save(spark, sample_dir).toPandas().set_index("feature")
    table = clinical.build_feature_table(spark, sample_dir).toPandas().set_index("subject_id")
    features = [f for f in stages.index if f in table]
    known = stages.loc[features]
    values = table[features].astype(float).fillna(known["median"])
    scaled = (values - known["mean"]) / known["scale"]
    margin = scaled.to_numpy() @ known["coefficient"].to_numpy() + stages["coefficient"]["(intercept)"]
    got = plans.score_patients(spark, sample_dir).toPandas().set_index("subject_id").loc[table.index]
    assert got["margin"].to_numpy() == pytest.approx(margin)
    assert got["probability"].to_numpy() == pytest.approx(1 / (1 + np.exp(-margin)))
    assert (got["prediction"] == (margin > 0)).all()
