"""Adjusted mortality against a plain numpy fit on a small made-up table."""

from __future__ import annotations

import numpy as np
import pytest

from intensiva.operators.adjustment import (
    COVARIATES, TREATMENTS, adjusted_mortality, covariate_balance, treatment_weights)

SCHEMA = ", ".join(f"{c} double" for c in COVARIATES) + ", " + ", ".join(f"{t} int" for t in [*TREATMENTS, "target"])


@pytest.fixture(scope="module")
def patients():
    """Older patients are ventilated and die more often; nobody has TSR, lactate is never measured."""
    draw = np.random.default_rng(4)
    age = draw.integers(20, 90, 60).astype(float)
    ventilated = (age + draw.normal(0, 20, 60) > 55).astype(int)
    died = (age + draw.normal(0, 25, 60) > 70).astype(int)
    return [(1.0, float(a), 5.0, 80.0, None if i % 7 else 16.0, None, 1.0, 1.0, int(v), i % 2, 0, int(d))
            for i, (a, v, d) in enumerate(zip(age, ventilated, died))]


def expected_weights(patients):
    """Ages, ventilation flags, deaths and the weights of a fit by plain gradient steps."""
    age, flag, died = (np.array([p[i] for p in patients], float) for i in (1, 8, 11))
    x = np.stack([(age - age.mean()) / age.std(), np.ones(60)], 1)  # every other covariate is constant
    beta = np.zeros(2)
    for _ in range(20_000):
        beta -= 0.1 * (beta + 0.1 * x.T @ (1 / (1 + np.exp(-x @ beta)) - flag))
    treated = 1 / (1 + np.exp(-x @ beta))
    return age, flag, died, np.where(flag == 1, 1 / treated, 1 / (1 - treated))


def test_adjusted_rates_follow_the_penalised_fit(spark, patients):
    weighted, prep = treatment_weights(spark.createDataFrame(patients, SCHEMA))
    assert "lactate" not in prep.features
    got = {(r.treatment, r.flag): r for r in adjusted_mortality(weighted).collect()}
    assert len(got) == 6
    assert (got["TSR", 1].patients, got["TSR", 1].adjusted_pct) == (0, None)
    _, flag, died, weight = expected_weights(patients)
    for value in (0, 1):
        mine = flag == value
        assert got["ventilacao", value].patients == mine.sum()
        assert got["ventilacao", value].adjusted_pct == pytest.approx(
            100 * (weight * died)[mine].sum() / weight[mine].sum(), rel=1e-9)


def test_balance_reports_means_before_and_after_weighting(spark, patients):
    weighted, prep = treatment_weights(spark.createDataFrame(patients, SCHEMA))
    balance = covariate_balance(weighted, prep.features).where("treatment = 'ventilacao'").collect()
    age, flag, _, weight = expected_weights(patients)
    assert len(balance) == 2
    for row in balance:
        mine = flag == row.flag
        assert row.anchor_age_mean == pytest.approx(age[mine].mean(), rel=1e-9)
        assert row.anchor_age_weighted_mean == pytest.approx(np.average(age[mine], weights=weight[mine]), rel=1e-9)
