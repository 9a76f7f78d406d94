"""Approximate jobs over a folder of clinical tables, for very large feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intensiva.operators import approx, cohorts, diagnoses, features
from intensiva.sources.catalog import clinical_tables


def approx_icu_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    t = clinical_tables(spark, data_dir)
    deaths = t.admissions.where(F.col("deathtime").isNotNull()).select(
        cohorts.SID, "hadm_id", "deathtime")
    dead_rows = (t.icustays.select(cohorts.SID, "hadm_id", "intime", "outtime")
                 .join(deaths, [cohorts.SID, "hadm_id"])
                 .where(F.col("deathtime").between(F.col("intime"), F.col("outtime"))))
    return approx.approx_icu_overview(t.admissions, t.icustays, dead_rows,
                                      cohorts.icu_los_per_stay(t.icustays))


def approx_diagnosis_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    t = clinical_tables(spark, data_dir)
    cohort = cohorts.icu_cohort(t.admissions, t.icustays)
    pairs = diagnoses.patient_categories(t.diagnoses_icd, t.d_icd_diagnoses, cohort,
                                         distinct=False)
    return approx.approx_distinct_per_group(pairs, "category")


def approx_feature_fill_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    t = clinical_tables(spark, data_dir)
    return approx.approx_fill_medians(features.fill_inputs(
        t.patients, t.admissions, t.icustays, t.labevents, t.chartevents))
