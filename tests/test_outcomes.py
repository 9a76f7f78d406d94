"""Death classes on one patient per edge case."""

from __future__ import annotations

from intensiva.operators import cohorts
from tests.builders import typed_table

ADMIT, DISCH = "2101-01-01 00:00:00", "2101-01-10 12:00:00"
IN, OUT = "2101-01-02 00:00:00", "2101-01-05 12:00:00"

# (case, admission changes, stay changes or None for no stay, date of death,
#  expected ICU, hospital, one-year, one-year exclusive)
CASES = [
    (1, {}, {}, None, 0, 0, 0, 0),
    (2, {"hospital_expire_flag": 1, "deathtime": IN}, {}, None, 1, 0, 0, 0),
    (3, {"hospital_expire_flag": 1, "deathtime": OUT}, {}, None, 1, 0, 0, 0),
    (4, {"hospital_expire_flag": 1, "deathtime": "2101-01-05 12:00:01"}, {}, None, 0, 1, 0, 0),
    (5, {}, {}, "2102-01-11", 0, 0, 1, 1),
    (6, {}, {}, "2102-01-12", 0, 0, 0, 0),
    (7, {}, {"outtime": "2101-01-10 08:00:00"}, "2101-01-10", 0, 0, 0, 0),
    (8, {"hospital_expire_flag": 1}, None, None, 0, 0, 0, 0),
    (9, {}, {}, "2101-01-08", 0, 0, 1, 1),
    (10, {"deathtime": "2101-01-03 00:00:00"}, {}, "2101-02-01", 1, 0, 1, 0),
]


def _tables(spark):
    pats, adms, stays = [], [], []
    for case, adm, stay, dod, *_ in CASES:
        pats.append({"subject_id": case, "gender": "M", "anchor_age": 50, "dod": dod})
        adms.append({"subject_id": case, "hadm_id": 100 + case, "admittime": ADMIT,
                     "dischtime": DISCH, "hospital_expire_flag": 0, "row_ord": case,
                     "admission_type": "URGENT", **adm})
        if stay is not None:
            stays.append({"subject_id": case, "hadm_id": 100 + case, "stay_id": 1000 + case,
                          "intime": IN, "outtime": OUT, "row_ord": case,
                          "first_careunit": "MICU", "last_careunit": "MICU", **stay})
    return (typed_table(spark, "patients", pats), typed_table(spark, "admissions", adms),
            typed_table(spark, "icustays", stays))


def _ids(df):
    return {r[0] for r in df.collect()}


def test_death_classes(spark):
    pats, adm, stays = _tables(spark)
    icu = _ids(cohorts.icu_deaths(adm, stays))
    hosp = _ids(cohorts.hospital_deaths(adm, stays))
    year = _ids(cohorts.one_year_deaths(adm, stays, pats))
    year_x = _ids(cohorts.one_year_deaths(adm, stays, pats, exclusive=True))
    for case, _, _, _, e_icu, e_hosp, e_year, e_year_x in CASES:
        assert (case in icu, case in hosp, case in year, case in year_x) == (
            bool(e_icu), bool(e_hosp), bool(e_year), bool(e_year_x)), case


def test_outcome_labels_union(spark):
    pats, adm, stays = _tables(spark)
    rows = {r["subject_id"]: r for r in cohorts.outcome_labels(pats, adm, stays).collect()}
    assert len(rows) == len(CASES)
    for case, _, _, _, e_icu, e_hosp, e_year, _ in CASES:
        r = rows[case]
        assert (r["morte_na_uti"], r["morte_hospitalar"], r["morte_1ano"]) == (e_icu, e_hosp, e_year)
        assert r["target"] == r["mortalidade_total"] == int(bool(e_icu or e_hosp or e_year))


def test_latest_rows_rank_nulls_last_and_ties_by_feed_order(spark):
    adm = typed_table(spark, "admissions", [
        {"subject_id": 1, "hadm_id": 1, "dischtime": None, "row_ord": 1},
        {"subject_id": 1, "hadm_id": 2, "dischtime": "2101-01-02 00:00:00", "row_ord": 3},
        {"subject_id": 1, "hadm_id": 3, "dischtime": "2101-01-02 00:00:00", "row_ord": 2},
        {"subject_id": 2, "hadm_id": 4, "dischtime": "bad text", "row_ord": 5},
        {"subject_id": 2, "hadm_id": 5, "dischtime": None, "row_ord": 4},
    ])
    got = {r["subject_id"]: r["hadm_id"]
           for r in cohorts.latest_admission_per_patient(adm).collect()}
    assert got == {1: 3, 2: 5}
