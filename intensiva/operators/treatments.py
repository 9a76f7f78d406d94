"""Treatment exposure and mortality comparisons.

Events attach to patients by ``subject_id`` only, so a flag means "ever
received". The three comparisons use different populations on purpose:
vasopressor exposure is taken from every prescription (exposed patients
need not be in the ICU cohort), ventilation is compared within the ICU
cohort, and renal replacement therapy within all admitted patients.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intensiva.functions.text import contains_any_ignore_case, equals_any
from intensiva.operators.cohorts import SID

# Procedure categories that mean mechanical ventilation: the word, in any case.
VENTILATION_WORDS = ["ventilation"]
# Drug names that mean a vasopressor: any of these words, in any case, anywhere.
VASOPRESSOR_WORDS = ["dopamine", "epinephrine", "norepinephrine", "phenylephrine", "vasopressin"]
# Procedure categories that mean renal replacement therapy, matched exactly.
RRT_CATEGORIES = ["Dialysis", "CRRT Filter Change"]


def ventilated(procedureevents: DataFrame) -> DataFrame:
    """Patients with any ventilation procedure."""
    return (procedureevents.where(contains_any_ignore_case("ordercategoryname", VENTILATION_WORDS))
            .select(SID).distinct())


def vasopressor_exposed(prescriptions: DataFrame) -> DataFrame:
    """Patients ever prescribed a vasopressor; dose, route and times ignored."""
    return (prescriptions.where(contains_any_ignore_case("drug", VASOPRESSOR_WORDS))
            .select(SID).distinct())


def rrt_given(procedureevents: DataFrame) -> DataFrame:
    """Patients with a renal replacement procedure; case and spaces matter."""
    return (procedureevents.where(equals_any("ordercategoryname", RRT_CATEGORIES))
            .select(SID).distinct())


def treatment_flags(patients: DataFrame, procedureevents: DataFrame,
                    prescriptions: DataFrame) -> DataFrame:
    """0/1 flags ``ventilacao``, ``vasopressor`` and ``TSR`` for every patient row."""
    proc = procedureevents.groupBy(SID).agg(
        F.max(contains_any_ignore_case("ordercategoryname", VENTILATION_WORDS).cast("int"))
        .alias("ventilacao"),
        F.max(equals_any("ordercategoryname", RRT_CATEGORIES).cast("int")).alias("TSR"))
    drugs = prescriptions.groupBy(SID).agg(
        F.max(contains_any_ignore_case("drug", VASOPRESSOR_WORDS).cast("int")).alias("vasopressor"))
    out = patients.select(SID).join(proc, SID, "left").join(drugs, SID, "left")
    return out.select(
        SID, *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c)
               for c in ("ventilacao", "vasopressor", "TSR")])


def compare_groups(members: DataFrame, deaths: DataFrame, labels: tuple[str, str],
                   empty_rate: float | None = None) -> DataFrame:
    """Death rate of two groups from a (subject_id, exposed) population.

    ``members`` holds one row per patient with a 0/1 ``exposed`` column.
    Returns exactly two rows, ``labels[0]`` for exposed patients and
    ``labels[1]`` for the rest, with ``patients``, ``deaths`` and
    ``mortality_pct`` (``empty_rate`` for an empty group). The counts come
    from one partially aggregated pass, so both rows exist even when empty.
    """
    marked = members.join(deaths.select(SID, F.lit(1).alias("_dead")), SID, "left")
    exposed = F.col("exposed") == 1
    dead = F.col("_dead").isNotNull()
    counts = marked.agg(
        F.count_if(exposed).alias("p1"), F.count_if(exposed & dead).alias("d1"),
        F.count_if(~exposed).alias("p0"), F.count_if(~exposed & dead).alias("d0"))
    rows = counts.select(F.explode(F.array(
        F.struct(F.lit(labels[0]).alias("group"), F.col("p1").alias("patients"),
                 F.col("d1").alias("deaths")),
        F.struct(F.lit(labels[1]).alias("group"), F.col("p0").alias("patients"),
                 F.col("d0").alias("deaths")))).alias("r")).select("r.*")
    rate = F.try_divide(F.col("deaths") * 100.0, F.col("patients"))
    if empty_rate is not None:
        rate = F.coalesce(rate, F.lit(float(empty_rate)))
    return rows.select("group", F.col("patients").cast("long"), F.col("deaths").cast("long"),
                       rate.cast("double").alias("mortality_pct"))


def vasopressor_mortality(prescriptions: DataFrame, icu_cohort: DataFrame,
                          icu_dead: DataFrame) -> DataFrame:
    """Everyone prescribed a vasopressor against ICU patients who never were."""
    exposed = vasopressor_exposed(prescriptions)
    members = exposed.select(SID, F.lit(1).alias("exposed")).unionByName(
        icu_cohort.join(exposed, SID, "left_anti").select(SID, F.lit(0).alias("exposed")))
    return compare_groups(members, icu_dead, ("Com Vasopressores", "Sem Vasopressores"))


def ventilation_mortality(procedureevents: DataFrame, icu_cohort: DataFrame,
                          icu_dead: DataFrame) -> DataFrame:
    """Ventilated against non-ventilated patients of the ICU cohort."""
    members = icu_cohort.join(ventilated(procedureevents).select(SID, F.lit(1).alias("exposed")),
                              SID, "left").fillna(0, subset=["exposed"])
    return compare_groups(members, icu_dead,
                          ("Com Ventilação Mecânica", "Sem Ventilação Mecânica"))


def rrt_mortality(procedureevents: DataFrame, admissions: DataFrame,
                  icu_dead: DataFrame) -> DataFrame:
    """Renal replacement therapy against none, within all admitted patients;
    an empty group has rate 0."""
    members = (admissions.select(SID).distinct()
               .join(rrt_given(procedureevents).select(SID, F.lit(1).alias("exposed")),
                     SID, "left").fillna(0, subset=["exposed"]))
    return compare_groups(members, icu_dead, ("Com TSR", "Sem TSR"), empty_rate=0.0)


def treatment_target_rates(flags: DataFrame, labels: DataFrame) -> DataFrame:
    """Share of patients with the target per treatment flag value: six rows."""
    joined = flags.join(labels.select(SID, "target"), SID)
    treatments = ["ventilacao", "vasopressor", "TSR"]
    aggs = []
    for t in treatments:
        for v in (0, 1):
            on = F.col(t) == v
            aggs += [F.count_if(on).alias(f"{t}_{v}_p"),
                     F.count_if(on & (F.col("target") == 1)).alias(f"{t}_{v}_d")]
    counts = joined.agg(*aggs)
    rows = counts.select(F.explode(F.array(*[
        F.struct(F.lit(t).alias("treatment"), F.lit(v).alias("flag"),
                 F.col(f"{t}_{v}_p").alias("patients"), F.col(f"{t}_{v}_d").alias("deaths"))
        for t in treatments for v in (0, 1)])).alias("r")).select("r.*")
    return rows.select(
        "treatment", F.col("flag").cast("int"), F.col("patients").cast("long"),
        F.col("deaths").cast("long"),
        F.coalesce(F.try_divide(F.col("deaths") * 100.0, F.col("patients")), F.lit(0.0))
        .alias("target_pct"))
