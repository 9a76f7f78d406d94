"""Approximate jobs against the exact ones, within the errors they promise."""

from __future__ import annotations

import pytest

from intensiva.operators import approx, features, summaries
from intensiva.plans import approximate, clinical


def test_overview_is_near_the_exact_one(spark, sample_dir):
    got = approximate.approx_icu_overview(spark, sample_dir).first()
    exact = clinical.icu_overview(spark, sample_dir).first()
    assert got.patients == pytest.approx(exact.patients, rel=0.02)
    assert got.deaths == pytest.approx(exact.deaths, rel=0.02)
    assert got.survivors == got.patients - got.deaths
    assert got.mortality_pct == pytest.approx(100 * got.deaths / got.patients)
    assert got.mean_icu_days == pytest.approx(exact.mean_icu_days)


def test_categories_below_the_sketch_size_are_exact(spark, sample_dir):
    got = {r.category: r.patients for r in approximate.approx_diagnosis_categories(spark, sample_dir).collect()}
    assert got == {r.category: r.patients for r in clinical.diagnosis_categories(spark, sample_dir).collect()}


def test_distinct_keys_of_small_and_large_groups(spark):
    pairs = spark.range(600_000).selectExpr("id % 300000 as subject_id", "'large' as category").union(
        spark.range(300).selectExpr("id % 100", "'small'"))
    got = {r.category: r.patients for r in approx.approx_distinct_per_group(pairs, "category").collect()}
    assert got["small"] == 100
    assert got["large"] == pytest.approx(300_000, rel=0.03)


def test_fill_medians_count_weights_in_ranks_and_patients_once(spark):
    rows = [(1, 10.0), (1, 20.0), (5, 30.0), (2, None)]
    inputs = spark.createDataFrame(
        [(weight, *[value] * 4, None) for weight, value in rows],
        "pair_weight long, " + ", ".join(f"{c} double" for c in features.FILLED_COLUMNS))
    got = {r.feature: (r["median"], r.non_null) for r in approx.approx_fill_medians(inputs).collect()}
    assert got == {c: (30.0, 3) for c in features.FILLED_COLUMNS[:4]} | {features.FILLED_COLUMNS[4]: (None, 0)}


def test_fill_medians_of_the_sample_have_near_ranks(spark, sample_dir):
    got = {r.feature: r for r in approximate.approx_feature_fill_medians(spark, sample_dir).collect()}
    table = clinical.feature_table_unfilled(spark, sample_dir).select("pair_weight", *features.FILLED_COLUMNS).toPandas()
    for name in features.FILLED_COLUMNS:
        known = table[table[name].notna()]
        values = sorted(known[name].repeat(known["pair_weight"]))
        ranks = [i for i, value in enumerate(values, 1) if value == got[name]["median"]]
        assert min(abs(rank - (len(values) + 1) / 2) for rank in ranks) <= max(0.5, 0.01 * len(values))
        assert got[name].non_null == len(known)


def test_overview_as_text(spark):
    overview = spark.createDataFrame([(8, 3, 5, 37.5, 2.345678)],
                                     "patients long, deaths long, survivors long, mortality_pct double, mean_icu_days double")
    assert {r.measure: r.text for r in summaries.icu_overview_formatted(overview).collect()} == {
        "patients": "8", "survivors": "5", "deaths": "3", "mortality_pct": "37.50%", "mean_icu_days": "2.35"}
