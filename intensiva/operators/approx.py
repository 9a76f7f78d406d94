"""Approximate counterparts for very large feeds.

Distinct patients are counted with sketches instead of an exact distinct
aggregation, whose final shuffle carries every distinct id; medians use the Greenwald-Khanna
summary behind ``percentile_approx``, whose buffer is bounded by its
accuracy instead of by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intensiva.operators.cohorts import SID
from intensiva.operators.features import FILLED_COLUMNS

# Relative standard deviation of the distinct-count sketches: about 0.5%, so
# two standard deviations stay well inside a 2% error.
SKETCH_RSD = 0.005
# Logarithm (base 2) of the keys that a theta sketch holds.
THETA_BITS = 16
# Rank accuracy of the approximate medians: rank error at most n / accuracy.
MEDIAN_ACCURACY = 10_000


def approx_icu_overview(admissions: DataFrame, icustays: DataFrame, icu_dead_rows: DataFrame,
                        icu_los: DataFrame) -> DataFrame:
    """Cohort size and ICU deaths from sketches; the mean stay length is exact.

    ``icu_dead_rows`` may repeat patients (one row per matching stay); the
    sketch removes the repeats.
    """
    cohort_rows = admissions.select(SID).join(icustays.select(SID), SID, "left_semi")
    counts = (cohort_rows.agg(F.approx_count_distinct(SID, SKETCH_RSD).alias("patients"))
              .crossJoin(icu_dead_rows.agg(
                  F.approx_count_distinct(SID, SKETCH_RSD).alias("deaths")))
              .crossJoin(icu_los.agg(F.avg("icu_los").alias("mean_icu_days"))))
    return counts.select(
        F.col("patients").cast("long"), F.col("deaths").cast("long"),
        (F.col("patients") - F.col("deaths")).cast("long").alias("survivors"),
        F.try_divide(F.col("deaths") * 100.0, F.col("patients")).alias("mortality_pct"),
        "mean_icu_days")


def approx_distinct_per_group(pairs: DataFrame, group: str, key: str = SID) -> DataFrame:
    """Distinct ``key`` per ``group`` from one theta sketch each, in one pass.

    A sketch holds up to 2^THETA_BITS keys as they are, so groups below that
    are exact; larger ones have a relative standard deviation of 0.4%.
    """
    return pairs.groupBy(group).agg(
        F.theta_sketch_estimate(F.theta_sketch_agg(key, THETA_BITS)).cast("long").alias("patients"))


def approx_fill_medians(inputs: DataFrame) -> DataFrame:
    """Approximate pair-weighted medians of the five filled columns.

    Each patient's value is repeated ``pair_weight`` times (a small
    per-patient count) so the summary sees the same multiset as the exact
    job; ``non_null`` is exact and counts patients once.
    """
    copies = inputs.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "pair_weight")))
    values = copies.select("copy", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
        for c in FILLED_COLUMNS])).alias("r")).select("copy", "r.feature", "r.value")
    return values.groupBy("feature").agg(
        F.percentile_approx("value", 0.5, MEDIAN_ACCURACY).alias("median"),
        F.count_if((F.col("copy") == 1) & F.col("value").isNotNull()).alias("non_null"))
