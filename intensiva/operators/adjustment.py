"""Mortality with and without each treatment, adjusted for case mix.

Treated patients differ from untreated ones. A logistic model gives each patient's
probability of being treated; weighting patients by the inverse of the
probability of what happened to them makes both groups resemble all patients.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intensiva.operators.model import C_PENALTY, Preprocessing, fit_preprocessing, newton_solve

TREATMENTS = ["ventilacao", "vasopressor", "TSR"]
COVARIATES = ["gender", "anchor_age", "num_diagnosticos", "heart_rate", "respiratory_rate",
              "lactate", "creatinine", "bilirubin_total"]


def treatment_weights(table: DataFrame) -> tuple[DataFrame, Preprocessing]:
    """Each row of the feature ``table`` once per treatment, with its flag and weight.

    The table is read several times, so it should be stored. Covariates are
    filled with their medians; one without any value is left out.
    """
    prep = fit_preprocessing(table, COVARIATES)
    filled = [prep.filled(f).alias(f) for f in prep.features]
    inputs = F.array(*[prep.z(f) for f in prep.features], F.lit(1.0))
    parts = []
    for treatment in TREATMENTS:
        rows = table.select(inputs.alias("_x"), F.col(treatment).cast("double").alias("_y"), F.lit(1.0).alias("_s"))
        weights = newton_solve(rows, len(prep.features) + 1, C_PENALTY)
        margin = reduce(lambda a, b: a + b, [F.lit(w) * prep.z(f) for w, f in zip(weights, prep.features)], F.lit(weights[-1]))
        treated = F.col(treatment) == 1
        # 1 / probability of the flag that the patient has
        weight = 1 + F.exp(F.when(treated, -margin).otherwise(margin))
        parts.append(table.select(F.lit(treatment).alias("treatment"), treated.cast("int").alias("flag"),
                                  "target", weight.alias("weight"), *filled))
    return reduce(DataFrame.unionByName, parts), prep


def adjusted_mortality(weighted: DataFrame) -> DataFrame:
    """Patients and weighted death rate per treatment and flag; six rows, whoever was treated."""
    groups = weighted.sparkSession.range(1).select(
        F.explode(F.array(*map(F.lit, TREATMENTS))).alias("treatment"), F.lit([0, 1]).alias("flags")).select(
        "treatment", F.explode("flags").alias("flag"))
    found = weighted.groupBy("treatment", "flag").agg(
        F.count(F.lit(1)).alias("patients"),
        (100 * F.sum(F.when(F.col("target") == 1, F.col("weight")).otherwise(0.0)) / F.sum("weight")).alias("adjusted_pct"))
    return groups.join(found, ["treatment", "flag"], "left").select(
        "treatment", "flag", F.coalesce("patients", F.lit(0)).cast("long").alias("patients"), "adjusted_pct")


def covariate_balance(weighted: DataFrame, covariates: list[str]) -> DataFrame:
    """Mean of each covariate per treatment and flag, before and after weighting."""
    return weighted.groupBy("treatment", "flag").agg(
        F.count(F.lit(1)).alias("patients"),
        *[F.avg(c).alias(f"{c}_mean") for c in covariates],
        *[(F.sum(F.col(c) * F.col("weight")) / F.sum("weight")).alias(f"{c}_weighted_mean") for c in covariates])
