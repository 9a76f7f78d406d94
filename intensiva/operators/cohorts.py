"""Cohorts and outcome classes.

All functions take typed tables (see :mod:`intensiva.sources.catalog`) and
return DataFrames. Patient sets are one-column DataFrames of ``subject_id``
that stay distributed; they are combined with semi, anti and existence
joins, never collected.

Death classes:

* ICU death: the admission's death time lies within a stay of the same
  admission, both ends included.
* Hospital death: an admission flagged as an in-hospital death, a patient
  with any ICU stay, not already an ICU death.
* One-year death: the latest admission (by discharge) ended alive, the date
  of death falls after the latest ICU exit and at most 365 whole days
  after that discharge. The stay and the admission are picked
  independently; a death on the day of ICU exit does not count, since the
  date is taken as midnight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from intensiva.functions.timeparse import fractional_days, whole_days

SID = "subject_id"


def hospital_los_per_admission(admissions: DataFrame) -> DataFrame:
    """Signed length of every admission row in fractional days."""
    return admissions.select(
        "row_ord", SID, "hadm_id",
        fractional_days("admittime", "dischtime").alias("hospital_los"))


def icu_los_per_stay(icustays: DataFrame) -> DataFrame:
    """Signed length of every ICU stay from its entry and exit times.

    The delivered ``los`` column is not read: it is rounded or missing in
    part of the feed.
    """
    return icustays.select(
        "stay_id", SID, "hadm_id", fractional_days("intime", "outtime").alias("icu_los"))


def icu_cohort(admissions: DataFrame, icustays: DataFrame) -> DataFrame:
    """Patients with at least one admission and at least one ICU stay."""
    return (admissions.select(SID).distinct()
            .join(icustays.select(SID), SID, "left_semi"))


def icu_deaths(admissions: DataFrame, icustays: DataFrame) -> DataFrame:
    """Patients whose death time lies within a stay of the same admission."""
    deaths = admissions.where(F.col("deathtime").isNotNull()).select(SID, "hadm_id", "deathtime")
    stays = icustays.where(F.col("intime").isNotNull() & F.col("outtime").isNotNull()) \
        .select(SID, "hadm_id", "intime", "outtime")
    return (stays.join(deaths, [SID, "hadm_id"])
            .where(F.col("deathtime").between(F.col("intime"), F.col("outtime")))
            .select(SID).distinct())


def hospital_deaths(admissions: DataFrame, icustays: DataFrame,
                    icu_dead: DataFrame | None = None) -> DataFrame:
    """Flagged in-hospital deaths of patients with any stay, not dead in the ICU."""
    icu_dead = icu_dead if icu_dead is not None else icu_deaths(admissions, icustays)
    return (admissions.where(F.col("hospital_expire_flag") == 1).select(SID).distinct()
            .join(icustays.select(SID), SID, "left_semi")
            .join(icu_dead, SID, "left_anti"))


def _latest_per_patient(df: DataFrame, time_col: str) -> DataFrame:
    # a per-patient top-1 window: Spark plans it with a group limit before the
    # shuffle, and a patient's admissions or stays are few
    order = Window.partitionBy(SID).orderBy(F.col(time_col).desc_nulls_last(), F.col("row_ord"))
    return (df.withColumn("_rank", F.row_number().over(order))
            .where(F.col("_rank") == 1).drop("_rank"))


def latest_admission_per_patient(admissions: DataFrame) -> DataFrame:
    """Each patient's admission with the latest discharge; NULL times rank last,
    ties go to the earliest feed position."""
    return _latest_per_patient(admissions, "dischtime").select(
        SID, "hadm_id", "row_ord", "admittime", "dischtime", "hospital_expire_flag")


def latest_stay_per_patient(icustays: DataFrame) -> DataFrame:
    """Each patient's ICU stay with the latest exit; NULL times rank last,
    ties go to the earliest feed position."""
    return _latest_per_patient(icustays, "outtime").select(
        SID, "stay_id", "hadm_id", "row_ord", "intime", "outtime")


def one_year_deaths(admissions: DataFrame, icustays: DataFrame, patients: DataFrame,
                    days: int = 365, exclusive: bool = False) -> DataFrame:
    """Deaths within ``days`` whole days of the latest discharge.

    With ``exclusive`` the patients counted as ICU or hospital deaths are
    removed, which makes the three classes disjoint.
    """
    adm = (latest_admission_per_patient(admissions)
           .where((F.col("hospital_expire_flag") == 0) & F.col("dischtime").isNotNull())
           .select(SID, "dischtime"))
    stay = (latest_stay_per_patient(icustays).where(F.col("outtime").isNotNull())
            .select(SID, "outtime"))
    dod = patients.where(F.col("dod").isNotNull()).select(SID, "dod")
    found = (adm.join(stay, SID).join(dod, SID)
             .where((F.col("dod") > F.col("outtime"))
                    & (whole_days("dischtime", "dod") <= days))
             .select(SID).distinct())
    if exclusive:
        icu_dead = icu_deaths(admissions, icustays)
        found = (found.join(icu_dead, SID, "left_anti")
                 .join(hospital_deaths(admissions, icustays, icu_dead), SID, "left_anti"))
    return found


def _flag(ids: DataFrame, name: str) -> DataFrame:
    return ids.select(SID, F.lit(1).alias(name))


def outcome_labels(patients: DataFrame, admissions: DataFrame, icustays: DataFrame) -> DataFrame:
    """Three death flags and their union, the mortality target, per patient row."""
    icu_dead = icu_deaths(admissions, icustays)
    hosp_dead = hospital_deaths(admissions, icustays, icu_dead)
    year_dead = one_year_deaths(admissions, icustays, patients)
    flags = ["morte_na_uti", "morte_hospitalar", "morte_1ano"]
    out = patients.select(SID)
    for ids, name in zip((icu_dead, hosp_dead, year_dead), flags):
        out = out.join(_flag(ids, name), SID, "left")
    out = out.fillna(0, subset=flags)
    any_death = ((F.col(flags[0]) + F.col(flags[1]) + F.col(flags[2])) > 0).cast("int")
    return out.select(
        SID, *[F.col(f).cast("int").alias(f) for f in flags],
        any_death.alias("mortalidade_total"), any_death.alias("target"))
