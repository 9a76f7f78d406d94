"""Per-patient features on rows built for each rule."""

from __future__ import annotations

import pytest

from intensiva.functions.quantiles import exact_median
from intensiva.operators import features, treatments
from intensiva.operators.diagnoses import diagnosis_title_categories
from tests.builders import typed_table


def test_lab_statistics_first_last_follow_feed_order(spark):
    labs = typed_table(spark, "labevents", [
        {"subject_id": 1, "itemid": 1, "valuenum": None, "row_ord": 1},
        {"subject_id": 1, "itemid": 1, "valuenum": 5.0, "row_ord": 2},
        {"subject_id": 1, "itemid": 1, "valuenum": 7.0, "row_ord": 3},
        {"subject_id": 1, "itemid": 1, "valuenum": None, "row_ord": 4},
        {"subject_id": 2, "itemid": 1, "valuenum": None, "row_ord": 5},
    ])
    rows = {r["subject_id"]: r for r in features.lab_statistics(labs).collect()}
    assert rows[1]["dif_exames"] == 2.0
    assert rows[1]["variancia_exames_lab"] == pytest.approx(2.0)
    assert rows[1]["num_exames_lab"] == 4
    assert rows[2]["dif_exames"] is None and rows[2]["variancia_exames_lab"] is None


def test_first_labs_named_by_test_id(spark):
    labs = typed_table(spark, "labevents", [
        {"subject_id": 1, "itemid": 50912, "valuenum": 1.2, "row_ord": 2},
        {"subject_id": 1, "itemid": 50885, "valuenum": 0.4, "row_ord": 3},
        {"subject_id": 1, "itemid": 50912, "valuenum": 9.9, "row_ord": 4},
        {"subject_id": 1, "itemid": 50912, "valuenum": None, "row_ord": 1},
    ])
    r = features.first_labs(labs).collect()[0]
    assert (r["lactate"], r["creatinine"], r["bilirubin_total"]) == (None, 1.2, 0.4)
    s = features.first_labs(labs, features.LAB_ITEMS_AS_SHIPPED).collect()[0]
    assert (s["creatinine"], s["bilirubin_total"]) == (0.4, 1.2)


def test_time_to_icu_fills_missing_first_wait_with_pair_median(spark):
    adm = typed_table(spark, "admissions", [
        {"subject_id": 1, "hadm_id": 10, "admittime": "2101-01-01 00:00:00", "row_ord": 1},
        {"subject_id": 1, "hadm_id": 11, "admittime": "2101-02-01 00:00:00", "row_ord": 2},
        {"subject_id": 2, "hadm_id": 20, "admittime": "2101-03-01 00:00:00", "row_ord": 3},
    ])
    stays = typed_table(spark, "icustays", [
        {"subject_id": 1, "hadm_id": 11, "stay_id": 1, "intime": "2101-02-02 00:00:00", "row_ord": 1},
        {"subject_id": 2, "hadm_id": 20, "stay_id": 2, "intime": "2101-03-04 00:00:00", "row_ord": 2},
    ])
    rows = {r["subject_id"]: r for r in features.time_to_icu(adm, stays).collect()}
    assert rows[1]["tempo_antes_uti"] == 2.0 and rows[1]["pair_count"] == 2
    assert rows[2]["tempo_antes_uti"] == 3.0 and rows[2]["pair_count"] == 1


def test_treatment_text_rules(spark):
    pats = typed_table(spark, "patients", [{"subject_id": i, "anchor_age": 50} for i in (1, 2, 3)])
    procs = typed_table(spark, "procedureevents", [
        {"subject_id": 1, "ordercategoryname": "dialysis"},
        {"subject_id": 2, "ordercategoryname": "Non-Invasive Ventilation"},
        {"subject_id": 2, "ordercategoryname": "Dialysis"},
        {"subject_id": 3, "ordercategoryname": "CRRT Filter Change "},
    ])
    drugs = typed_table(spark, "prescriptions", [
        {"subject_id": 1, "drug": "NORepinephrine"}, {"subject_id": 2, "drug": None},
        {"subject_id": 3, "drug": "Racepinephrine inhaled"},
    ])
    rows = {r["subject_id"]: (r["ventilacao"], r["vasopressor"], r["TSR"])
            for r in treatments.treatment_flags(pats, procs, drugs).collect()}
    assert rows == {1: (0, 1, 0), 2: (1, 0, 1), 3: (0, 1, 0)}


def test_title_categories_first_rule_wins(spark):
    d = typed_table(spark, "d_icd_diagnoses", [
        {"icd_code": "A", "icd_version": 9, "long_title": "Diabetes with hypertension"},
        {"icd_code": "B", "icd_version": 9, "long_title": None},
        {"icd_code": "C", "icd_version": 9, "long_title": "Atrial  fibrillation"},
        {"icd_code": "D", "icd_version": 9, "long_title": "HYPERLIPIDEMIA, mixed"},
    ])
    got = {r["icd_code"]: r["category"] for r in diagnosis_title_categories(d).collect()}
    assert got == {"A": "Hipertensão", "B": "Outros", "C": "Outros", "D": "Hiperlipidemia"}


def test_weighted_fill_median_counts_pairs(spark):
    df = spark.createDataFrame([(1, 1.0, 1), (2, 2.0, 1), (3, 9.0, 2), (4, None, 3)],
                               "k long, v double, w long")
    r = exact_median(df, None, "v", "w").collect()[0]
    assert r["median"] == 5.5 and r["n"] == 4


@pytest.mark.parametrize("n", [1, 2, 7, 1000, 1001])
def test_exact_median_matches_sorting(spark, n):
    import random
    rng = random.Random(n)
    values = [rng.choice([rng.gauss(0, 1), rng.expovariate(0.01), 3.0]) for _ in range(n)]
    df = spark.createDataFrame([("a", v) for v in values] + [("b", float(i)) for i in range(4)],
                               "key string, v double")
    got = {r["key"]: r["median"]
           for r in exact_median(df, "key", "v").collect()}
    s = sorted(values)
    expected = (s[(n - 1) // 2] + s[n // 2]) / 2
    assert got["a"] == pytest.approx(expected, rel=0, abs=0)
    assert got["b"] == 1.5


def test_log_and_ratios_guard_their_domain(spark):
    df = spark.createDataFrame(
        [(6, 2, 3.0, 5.0, -1.0), (6, None, 3.0, -1.0, -2.0), (None, 2, None, 5.0, 0.0)],
        "num_diagnosticos long, num_admissoes_hospital long, total_icu_los double, duracao_internacao double, dif_exames double")
    got = [tuple(r) for r in df.select(*[c.alias(n) for n, c in features.derived_columns().items()]).collect()]
    assert got == [(2.0, 0.5, None), (None, None, None), (None, None, 0.0)]


def test_profile_counts_and_summarises_each_column(spark):
    columns = [c for c, _ in features.FEATURE_TABLE_COLUMNS]
    rows = [tuple(i if c == "subject_id" else v if c == "lactate" else 1 for c in columns)
            for i, v in enumerate([4.0, None, 1.0, 2.0, 9.0])]
    table = spark.createDataFrame(
        [tuple(None if v is None else float(v) for v in r) for r in rows], ", ".join(f"{c} double" for c in columns))
    got = {r.column_name: tuple(r)[1:] for r in features.feature_table_profile(table).collect()}
    assert set(got) == set(columns) - {"subject_id"}
    assert got["lactate"] == (5, 4, 1.0, 9.0, 4.0, 3.0)
    assert got["gender"] == (5, 5, 1.0, 1.0, 1.0, 1.0)
