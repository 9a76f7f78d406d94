"""Descriptive ICU mortality summaries and the data behind the report charts.

Every summary is a small aggregate of distributed inputs: one-row totals
are computed with partial aggregation and reshaped into labelled rows, so a
zero count keeps its row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intensiva.functions.text import two_decimals
from intensiva.functions.quantiles import exact_median
from intensiva.functions.timeparse import fractional_days
from intensiva.operators.cohorts import SID

HISTOGRAM_BINS = 30
DENSITY_POINTS = 200

# Labels of the three disjoint death classes, in report order.
DEATH_CLASS_LABELS = ["Mortes Intra-UTI", "Mortes Hospitalares", "Mortes em até 1 Ano"]
# Labels of the overall outcome: target 0 is alive, target 1 dead.
SURVIVAL_LABELS = {0: "Vivos", 1: "Mortos"}


def _count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def icu_overview(cohort: DataFrame, icu_dead: DataFrame, icu_los: DataFrame) -> DataFrame:
    """Cohort size, ICU deaths, survivors, death rate and mean stay length.

    The mean weighs each stay once over all stays with a computable length.
    The three inputs reduce to one row each before they are combined.
    """
    totals = (_count(cohort, "patients")
              .crossJoin(_count(icu_dead, "deaths"))
              .crossJoin(icu_los.agg(F.avg("icu_los").alias("mean_icu_days"))))
    return totals.select(
        "patients", "deaths", (F.col("patients") - F.col("deaths")).alias("survivors"),
        F.try_divide(F.col("deaths") * 100.0, F.col("patients")).alias("mortality_pct"),
        "mean_icu_days")


def icu_overview_formatted(overview: DataFrame) -> DataFrame:
    """The overview as display text, one row per measure."""
    o = overview
    pairs = [
        ("patients", o["patients"].cast("string")),
        ("survivors", o["survivors"].cast("string")),
        ("deaths", o["deaths"].cast("string")),
        ("mortality_pct", F.concat(two_decimals(o["mortality_pct"]), F.lit("%"))),
        ("mean_icu_days", two_decimals(o["mean_icu_days"])),
    ]
    return o.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), t.alias("text")) for m, t in pairs])).alias("r")) \
        .select("r.*")


def gender_distribution(patients: DataFrame) -> DataFrame:
    """Patients per recorded gender text, exactly as stored; NULL not counted."""
    return (patients.where(F.col("gender").isNotNull())
            .groupBy("gender").agg(F.count(F.lit(1)).alias("n")))


def gender_mortality(patients: DataFrame, labels: DataFrame) -> DataFrame:
    """Patients and target deaths by gender text; NULL gender is its own row."""
    joined = patients.select(SID, "gender").join(labels.select(SID, "target"), SID)
    return (joined.groupBy("gender").agg(
        F.count(F.lit(1)).alias("patients"),
        F.count_if(F.col("target") == 1).alias("deaths"))
        .withColumn("mortality_pct", F.col("deaths") * 100.0 / F.col("patients")))


def icu_los_histogram(icu_los: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Counts of stay lengths in equal-width bins from the shortest to the longest.

    Bin i covers [lo + (i-1)w, lo + iw); the last bin also holds the maximum.
    Empty bins are kept with n = 0; a single distinct value widens the range
    by half a day on both sides.
    """
    values = icu_los.where(F.col("icu_los").isNotNull()).select(F.col("icu_los").alias("x"))
    bounds = values.agg(F.min("x").alias("mn"), F.max("x").alias("mx"),
                        F.count(F.lit(1)).alias("cnt"))
    bounds = bounds.where(F.col("cnt") > 0).select(
        F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
        F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"))
    bounds = bounds.withColumn("width", (F.col("hi") - F.col("lo")) / bins)

    def lower(i):
        return F.col("lo") + (i - 1) * F.col("width")

    def upper(i):
        return F.col("lo") + i * F.col("width")

    # bounds is one row, so the broadcast is bounded
    guess = F.least(F.greatest(
        F.floor((F.col("x") - F.col("lo")) / F.col("width")).cast("int") + 1, F.lit(1)),
        F.lit(bins))
    placed = values.crossJoin(F.broadcast(bounds)).withColumn("g", guess)
    # settle values that floating point put one bin off, by the bins' own edges
    settled = placed.withColumn(
        "bin",
        F.when((F.col("g") > 1) & (F.col("x") < lower(F.col("g"))), F.col("g") - 1)
        .when((F.col("g") < bins) & (F.col("x") >= upper(F.col("g"))), F.col("g") + 1)
        .otherwise(F.col("g")))
    counts = settled.groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    grid = (bounds.select("lo", "width",
                          F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")))
    return (grid.join(counts, "bin", "left")
            .select(F.col("bin").cast("int"), lower(F.col("bin")).alias("lower"),
                    upper(F.col("bin")).alias("upper"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def icu_los_density(icu_los: DataFrame, points: int = DENSITY_POINTS,
                    bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Gaussian kernel density of stay lengths, on the histogram's count scale.

    Bandwidth h = s * n^(-1/5) (Scott's rule with the sample deviation).
    Equal lengths are counted first, so the work grows with the distinct
    lengths (whole seconds), not with the stays; each contributes to all
    ``points`` grid points with its count. No rows when n < 2, h = 0 or all values are equal.
    """
    values = icu_los.where(F.col("icu_los").isNotNull()).select(F.col("icu_los").alias("x"))
    stats = values.agg(F.count(F.lit(1)).alias("n"), F.min("x").alias("lo"),
                       F.max("x").alias("hi"), F.stddev_samp("x").alias("s"))
    stats = (stats.withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), -0.2))
             .where((F.col("n") >= 2) & (F.col("h") > 0) & (F.col("hi") > F.col("lo"))))
    # stats is one row: a bounded broadcast
    spread = (values.groupBy("x").agg(F.count(F.lit(1)).alias("stays")).crossJoin(F.broadcast(stats))
              .select("x", "stays", "lo", "hi", "h",
                      F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")))
    grid_x = F.col("lo") + F.col("point") * (F.col("hi") - F.col("lo")) / (points - 1)
    z = (grid_x - F.col("x")) / F.col("h")
    sums = spread.groupBy("point").agg(F.sum(F.col("stays") * F.exp(-0.5 * z * z)).alias("k"))
    inv_sqrt_2pi = 1.0 / math.sqrt(2.0 * math.pi)
    scale = (F.col("n") * (F.col("hi") - F.col("lo")) / bins) / (F.col("n") * F.col("h"))
    return (sums.crossJoin(F.broadcast(stats))
            .select(F.col("point").cast("int"),
                    grid_x.alias("x"),
                    (scale * F.col("k") * inv_sqrt_2pi).alias("y")))


def icu_death_counts(admissions: DataFrame, icustays: DataFrame, cohort: DataFrame,
                     icu_dead: DataFrame) -> DataFrame:
    """Admission-by-stay pairs of cohort patients, by died-in-ICU flag.

    Each patient weighs (admission rows) x (stay rows); the product is taken
    from per-patient counts, so the pairs are never materialised.
    """
    adm = admissions.groupBy(SID).agg(F.count(F.lit(1)).alias("a"))
    stays = icustays.groupBy(SID).agg(F.count(F.lit(1)).alias("s"))
    weights = (cohort.join(adm, SID).join(stays, SID)
               .join(icu_dead.select(SID, F.lit(1).alias("_dead")), SID, "left"))
    return (weights.groupBy(F.coalesce(F.col("_dead"), F.lit(0)).cast("int").alias("died_in_icu"))
            .agg(F.sum(F.col("a") * F.col("s")).cast("long").alias("n")))


def icu_death_counts_by_patient(cohort: DataFrame, icu_dead: DataFrame) -> DataFrame:
    """Cohort patients by died-in-ICU flag."""
    marked = cohort.join(icu_dead.select(SID, F.lit(1).alias("_dead")), SID, "left")
    return (marked.groupBy(F.coalesce(F.col("_dead"), F.lit(0)).cast("int").alias("died_in_icu"))
            .agg(F.count(F.lit(1)).alias("n")))


def mortality_breakdown(icu_dead: DataFrame, hospital_dead: DataFrame,
                        one_year_exclusive: DataFrame) -> DataFrame:
    """Sizes of the three disjoint death classes; always three rows."""
    counts = (_count(icu_dead, "c0").crossJoin(_count(hospital_dead, "c1"))
              .crossJoin(_count(one_year_exclusive, "c2")))
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(label).alias("category"), F.col(f"c{i}").cast("long").alias("n"))
        for i, label in enumerate(DEATH_CLASS_LABELS)])).alias("r")).select("r.*")


def overall_survival(labels: DataFrame) -> DataFrame:
    """Patients alive and dead by the combined target."""
    status = (F.when(F.col("target") == 1, F.lit(SURVIVAL_LABELS[1]))
              .otherwise(F.lit(SURVIVAL_LABELS[0])))
    return labels.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("n"))


def long_form(df: DataFrame, section: str, label: Column | str,
              measures: list[str]) -> DataFrame:
    """Reshape a summary into (section, label, measure, value) rows."""
    lab = F.col(label) if isinstance(label, str) else label
    return df.select(
        F.lit(section).alias("section"), lab.cast("string").alias("label"),
        F.explode(F.array(*[
            F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
            for m in measures])).alias("r")).select("section", "label", "r.measure", "r.value")



def stay_los_by_careunit(admissions: DataFrame, icustays: DataFrame) -> DataFrame:
    """ICU stay length and ICU deaths per first care unit.

    Per unit: distinct stays and patients, mean and exact median stay length
    (each stay once, its length from entry and exit times; replayed rows
    repeat a stay), ICU deaths (patients whose death time lies within a stay
    of that unit in the same admission, ends included) and the death rate
    per 100 patients. Stay rows without a care unit are left out. Units are
    few, so every aggregate is partially combined before its shuffle; a unit
    holding most stays stays cheap.
    """
    stays = (icustays.where(F.col("first_careunit").isNotNull())
             .select(SID, "hadm_id", "stay_id", "first_careunit", "intime", "outtime"))
    per_stay = (stays.withColumn("icu_los", fractional_days("intime", "outtime"))
                .groupBy("first_careunit", "stay_id").agg(F.max("icu_los").alias("icu_los")))
    los = per_stay.groupBy("first_careunit").agg(
        F.count(F.lit(1)).alias("stays"), F.avg("icu_los").alias("mean_icu_days"))
    medians = exact_median(per_stay, "first_careunit", "icu_los").select(
        "first_careunit", F.col("median").alias("median_icu_days"))
    patients = (stays.select("first_careunit", SID).distinct()
                .groupBy("first_careunit").agg(F.count(F.lit(1)).alias("patients")))
    deaths = admissions.where(F.col("deathtime").isNotNull()).select(SID, "hadm_id", "deathtime")
    died = (stays.where(F.col("intime").isNotNull() & F.col("outtime").isNotNull())
            .join(deaths, [SID, "hadm_id"])
            .where(F.col("deathtime").between(F.col("intime"), F.col("outtime")))
            .select("first_careunit", SID).distinct()
            .groupBy("first_careunit").agg(F.count(F.lit(1)).alias("icu_deaths")))
    out = (los.join(patients, "first_careunit")
           .join(medians, "first_careunit", "left")
           .join(died, "first_careunit", "left"))
    deaths_n = F.coalesce(F.col("icu_deaths"), F.lit(0)).cast("long")
    return out.select(
        "first_careunit", "stays", "patients", "mean_icu_days", "median_icu_days",
        deaths_n.alias("icu_deaths"),
        F.try_divide(deaths_n * 100.0, F.col("patients")).alias("mortality_pct"))
