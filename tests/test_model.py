"""Split quotas, class weights, metrics and the penalised fit."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from intensiva.operators import model as M


def _table(spark, n_neg=69, n_pos=31):
    rng = np.random.default_rng(7)
    rows = []
    for i in range(n_neg + n_pos):
        y = 1 if i >= n_neg else 0
        rows.append((1000 + i, y, float(rng.normal(y, 1.0)), float(rng.normal(0, 2.0)),
                     None if i % 7 == 0 else float(rng.integers(0, 5))))
    return spark.createDataFrame(rows, "subject_id long, target int, a double, b double, c double")


def test_split_quotas_and_balanced_weights(spark):
    table = _table(spark)
    split = M.stratified_split(table)
    counts = {(r["target"], r["split"]): r["count"]
              for r in split.groupBy("target", "split").count().collect()}
    assert counts[(0, "test")] == 21 and counts[(1, "test")] == 9
    train = table.join(split.where(F.col("split") == "train"), ["subject_id", "target"])
    w = {r["target"]: r["weight"] for r in M.balanced_weights(train).collect()}
    assert w[0] == pytest.approx(70 / 96) and w[1] == pytest.approx(70 / 44)


def test_quota_remainder_goes_to_larger_fraction():
    assert M.test_quotas({0: 69, 1: 31}) == {0: 21, 1: 9}
    assert sum(M.test_quotas({0: 5, 1: 5}).values()) == 3
    assert M.test_quotas({0: 5, 1: 5}) == {0: 2, 1: 1}


def test_folds_balance_classes(spark):
    folds = M.stratified_folds(_table(spark))
    sizes = [r["count"] for r in folds.groupBy("fold").count().collect()]
    assert sorted(sizes) == [20] * 5
    per_class = folds.groupBy("target", "fold").count().collect()
    by_class = {}
    for r in per_class:
        by_class.setdefault(r["target"], []).append(r["count"])
    assert all(max(v) - min(v) <= 1 for v in by_class.values())


def _newton_reference(z, y, s, c):
    beta = np.zeros(z.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-(z @ beta)))
        g = beta + c * z.T @ (s * (p - y))
        h = np.eye(len(beta)) + c * (z.T * (s * p * (1 - p))) @ z
        beta -= np.linalg.solve(h, g)
    return beta


def test_fit_matches_penalised_objective(spark):
    table = _table(spark)
    ranked = table.join(M.class_ranks(table).select("subject_id", "rank"), "subject_id")
    fit = M.fit_model(ranked, ["a", "b", "c"])
    pdf = ranked.select("target", *[fit.prep.z(f).alias(f) for f in fit.prep.features]).toPandas()
    z = np.c_[pdf[fit.prep.features].to_numpy(), np.ones(len(pdf))]
    y = pdf["target"].to_numpy().astype(float)
    n, n1 = len(y), y.sum()
    s = np.where(y == 1, n / (2 * n1), n / (2 * (n - n1)))
    expected = _newton_reference(z, y, s, 0.1)
    got = np.array([fit.coefficients[f] for f in fit.prep.features] + [fit.intercept])
    assert np.max(np.abs(got - expected)) < 1e-9


def test_metrics_are_zero_when_undefined(spark):
    preds = spark.createDataFrame([(1, 0), (1, 0), (0, 0)], "target int, prediction int")
    m = M.binary_metrics(preds).first()
    assert (m["precision"], m["recall"], m["f1"]) == (0.0, 0.0, 0.0)
    assert m["accuracy"] == pytest.approx(1 / 3)
    cells = {(r["actual"], r["predicted"]): r["n"] for r in M.confusion_matrix(preds).collect()}
    assert cells == {(0, 0): 1, (0, 1): 0, (1, 0): 2, (1, 1): 0}


def test_shap_contributions_add_up_to_margin(spark):
    table = _table(spark)
    ranked = table.join(M.class_ranks(table).select("subject_id", "rank"), "subject_id")
    fit = M.fit_model(ranked, ["a", "b", "c"])
    contrib = M.linear_shap(fit, ranked, ranked)
    sums = contrib.groupBy("subject_id").agg((F.sum("contribution") + F.first("base_value"))
                                             .alias("total"))
    margins = M.score(fit, ranked).select("subject_id", "margin")
    gap = sums.join(margins, "subject_id").agg(F.max(F.abs(F.col("total") - F.col("margin"))))
    assert gap.first()[0] < 1e-9


def test_calibration_matches_brute_force_bins(spark):
    rng = np.random.default_rng(11)
    margins = list(rng.normal(0, 3, 200)) + [0.0, 40.0, -40.0, None]
    labels = [int(v) for v in rng.integers(0, 2, len(margins))]
    preds = spark.createDataFrame(
        [(i, y, None if m is None else float(m)) for i, (y, m) in enumerate(zip(labels, margins))],
        "subject_id long, target int, margin double")
    got = {r["bin"]: r for r in M.calibration(preds).collect()}
    assert sorted(got) == list(range(1, 11))
    for b in range(1, 11):
        members = [(1 / (1 + np.exp(-m)), y) for m, y in zip(margins, labels)
                   if m is not None and min(int(np.floor(10 / (1 + np.exp(-m)))) + 1, 10) == b]
        r = got[b]
        assert r["patients"] == len(members)
        assert (r["lower"], r["upper"]) == pytest.approx(((b - 1) / 10, b / 10))
        if members:
            assert r["mean_predicted"] == pytest.approx(np.mean([p for p, _ in members]))
            assert r["observed_rate"] == pytest.approx(np.mean([y for _, y in members]))
        else:
            assert r["mean_predicted"] is None and r["observed_rate"] is None


def test_fold_coefficients_cover_every_fold(spark, sample_dir):
    from intensiva.plans import model as PM
    coefs = PM.fold_model_coefficients(spark, sample_dir).collect()
    folds = {r["fold"] for r in coefs}
    assert folds == {None, 0, 1, 2, 3, 4}
    final = {r["feature"]: r["coefficient"] for r in coefs if r["fold"] is None}
    fitted = dict(PM.model_coefficients(PM.training(spark, sample_dir).model))
    assert final == pytest.approx(fitted)
    for r in coefs:
        values = [x["coefficient"] for x in coefs
                  if x["feature"] == r["feature"] and x["fold"] is not None]
        assert r["fold_std"] == pytest.approx(float(np.std(values)))
    cv = PM.cross_validate(spark, sample_dir).collect()
    assert [r["fold"] for r in cv] == [0, 1, 2, 3, 4, None]


def test_preprocessing_fills_with_medians_and_scales(spark):
    rows = spark.createDataFrame([(1, 1.0, None), (2, None, None), (3, 3.0, None), (4, 8.0, None)],
                                 "subject_id long, a double, b double")
    prep = M.fit_preprocessing(rows, ["a", "b"])
    assert prep.features == ["a"]  # b has no value
    assert prep.medians == {"a": 3.0}
    assert prep.means["a"] == pytest.approx(3.75)  # of 1, 3, 3, 8
    assert prep.stds["a"] == pytest.approx(np.std([1, 3, 3, 8]))
    model = M.LinearModel(prep, {"a": 2.0}, 0.5, None)
    scaled = {r.subject_id: r.z for r in M.scaled_features(model, rows).collect()}
    assert scaled[2] == pytest.approx((3 - 3.75) / np.std([1, 3, 3, 8]))


def test_contributions_add_up_to_the_margin(spark):
    rows = spark.createDataFrame([(1, 1.0, 2.0), (2, 5.0, None), (3, 3.0, 4.0)], "subject_id long, a double, b double")
    prep = M.Preprocessing(["a", "b"], {"a": 3.0, "b": 3.0}, {"a": 2.0, "b": 3.0}, {"a": 2.0, "b": 0.0})
    model = M.LinearModel(prep, {"a": 2.0, "b": -1.0}, 0.5, None)
    parts = M.linear_shap(model, rows, rows)
    # z of a: -0.5, 1.5, 0.5 (mean 0.5); z of b, whose scale is 0: -1, 0, 1 (mean 0)
    got = {(r.subject_id, r.feature): r.contribution for r in parts.collect()}
    assert got == pytest.approx({(1, "a"): -2.0, (2, "a"): 2.0, (3, "a"): 0.0, (1, "b"): 1.0, (2, "b"): 0.0, (3, "b"): -1.0})
    assert {r.base_value for r in parts.collect()} == {1.5}
    ranked = M.shap_importance(parts)
    assert [(r.feature, r.rank) for r in ranked.orderBy("rank").collect()] == [("a", 1), ("b", 2)]
    assert {r.feature: r.importance for r in ranked.collect()} == pytest.approx({"a": 4 / 3, "b": 2 / 3})
    summary = {(r.subject_id, r.feature): (r.raw_value, r["rank"]) for r in M.shap_summary(parts, ranked, rows, ["a", "b"]).collect()}
    assert summary[2, "b"] == (None, 2) and summary[2, "a"] == (5.0, 1) and len(summary) == 6


def test_classification_report_by_hand(spark):
    # true and predicted class: 3 of (0, 0), 1 of (0, 1), 2 of (1, 0), 4 of (1, 1)
    pairs = [(0, 0)] * 3 + [(0, 1)] + [(1, 0)] * 2 + [(1, 1)] * 4
    got = {r.label: tuple(r)[1:] for r in M.classification_report(
        spark.createDataFrame(pairs, "target int, prediction int")).collect()}
    assert got["0"] == pytest.approx((3 / 5, 3 / 4, 2 / 3, 4))
    assert got["1"] == pytest.approx((4 / 5, 4 / 6, 8 / 11, 6))
    assert got["accuracy"] == (None, None, 0.7, 10)
    assert got["macro avg"] == pytest.approx((0.7, 17 / 24, (2 / 3 + 8 / 11) / 2, 10))
    assert got["weighted avg"] == pytest.approx((0.72, 0.7, 0.4 * 2 / 3 + 0.6 * 8 / 11, 10))
