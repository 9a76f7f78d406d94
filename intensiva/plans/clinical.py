"""Named jobs over a folder of clinical tables.

Each function takes a SparkSession and the folder holding the nine
clinical tables and returns a DataFrame plan; nothing runs until the
caller acts on it (except the small scalar lookups noted in the operators
and the jobs that write tables). Jobs that write put their output below
the session's work root, see :func:`intensiva.session.work_path`.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intensiva.operators import (
    adjustment, cohorts, courses, diagnoses, features, pathways, quality, refresh, summaries,
    treatments)
from intensiva.plans.ingest import ingest
from intensiva.session import work_path, work_root
from intensiva.sources.catalog import clinical_tables
from intensiva.sources.csv_io import read_feature_csv, write_csv_folder
from intensiva.sources.versioned import read_latest, write_version


def _t(spark: SparkSession, data_dir: str):
    return clinical_tables(spark, data_dir)


# ---------------------------------------------------------------- lengths of stay

def hospital_los_per_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.hospital_los_per_admission(_t(spark, data_dir).admissions)


def icu_los_per_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.icu_los_per_stay(_t(spark, data_dir).icustays)


# ---------------------------------------------------------------- cohorts and outcomes

def icu_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return cohorts.icu_cohort(t.admissions, t.icustays)


def icu_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return cohorts.icu_deaths(t.admissions, t.icustays)


def hospital_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return cohorts.hospital_deaths(t.admissions, t.icustays)


def one_year_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return cohorts.one_year_deaths(t.admissions, t.icustays, t.patients)


def one_year_deaths_exclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return cohorts.one_year_deaths(t.admissions, t.icustays, t.patients, exclusive=True)


def outcome_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return cohorts.outcome_labels(t.patients, t.admissions, t.icustays)


def latest_admission_per_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.latest_admission_per_patient(_t(spark, data_dir).admissions)


def latest_stay_per_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.latest_stay_per_patient(_t(spark, data_dir).icustays)


# ---------------------------------------------------------------- summaries

def icu_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return summaries.icu_overview(cohorts.icu_cohort(t.admissions, t.icustays),
                                  cohorts.icu_deaths(t.admissions, t.icustays),
                                  cohorts.icu_los_per_stay(t.icustays))


def stay_los_by_careunit(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return summaries.stay_los_by_careunit(t.admissions, t.icustays)


def icu_overview_formatted(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.icu_overview_formatted(icu_overview(spark, data_dir))


def gender_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.gender_distribution(_t(spark, data_dir).patients)


def gender_mortality(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return summaries.gender_mortality(
        t.patients, cohorts.outcome_labels(t.patients, t.admissions, t.icustays))


def icu_los_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.icu_los_histogram(cohorts.icu_los_per_stay(_t(spark, data_dir).icustays))


def icu_los_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.icu_los_density(cohorts.icu_los_per_stay(_t(spark, data_dir).icustays))


def icu_death_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return summaries.icu_death_counts(t.admissions, t.icustays,
                                      cohorts.icu_cohort(t.admissions, t.icustays),
                                      cohorts.icu_deaths(t.admissions, t.icustays))


def icu_death_counts_by_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return summaries.icu_death_counts_by_patient(cohorts.icu_cohort(t.admissions, t.icustays),
                                                 cohorts.icu_deaths(t.admissions, t.icustays))


def mortality_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    icu_dead = cohorts.icu_deaths(t.admissions, t.icustays)
    return summaries.mortality_breakdown(
        icu_dead, cohorts.hospital_deaths(t.admissions, t.icustays, icu_dead),
        cohorts.one_year_deaths(t.admissions, t.icustays, t.patients, exclusive=True))


def overall_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return summaries.overall_survival(cohorts.outcome_labels(t.patients, t.admissions, t.icustays))


# ---------------------------------------------------------------- diagnoses and treatments

def diagnosis_title_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnoses.diagnosis_title_categories(_t(spark, data_dir).d_icd_diagnoses)


def diagnosis_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return diagnoses.diagnosis_categories(t.diagnoses_icd, t.d_icd_diagnoses,
                                          cohorts.icu_cohort(t.admissions, t.icustays))


def diagnosis_category_mortality(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return diagnoses.diagnosis_category_mortality(
        t.diagnoses_icd, t.d_icd_diagnoses, cohorts.icu_cohort(t.admissions, t.icustays),
        cohorts.icu_deaths(t.admissions, t.icustays))


def treatment_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return treatments.treatment_flags(t.patients, t.procedureevents, t.prescriptions)


def vasopressor_mortality(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return treatments.vasopressor_mortality(t.prescriptions,
                                            cohorts.icu_cohort(t.admissions, t.icustays),
                                            cohorts.icu_deaths(t.admissions, t.icustays))


def ventilation_mortality(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return treatments.ventilation_mortality(t.procedureevents,
                                            cohorts.icu_cohort(t.admissions, t.icustays),
                                            cohorts.icu_deaths(t.admissions, t.icustays))


def rrt_mortality(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return treatments.rrt_mortality(t.procedureevents, t.admissions,
                                    cohorts.icu_deaths(t.admissions, t.icustays))


def treatment_target_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return treatments.treatment_target_rates(
        treatments.treatment_flags(t.patients, t.procedureevents, t.prescriptions),
        cohorts.outcome_labels(t.patients, t.admissions, t.icustays))


# ---------------------------------------------------------------- features

def utilization_features(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return features.utilization_features(t.icustays, t.admissions, t.diagnoses_icd,
                                         t.procedureevents)


def time_to_icu(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return features.time_to_icu(t.admissions, t.icustays)


def lab_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.lab_statistics(_t(spark, data_dir).labevents)


def lab_statistics_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.lab_statistics_by_item(_t(spark, data_dir).labevents)


def first_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.first_vitals(_t(spark, data_dir).chartevents)


def first_labs(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.first_labs(_t(spark, data_dir).labevents)


def first_labs_as_shipped(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.first_labs(_t(spark, data_dir).labevents, features.LAB_ITEMS_AS_SHIPPED)


def first_value_per_patient_item(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.first_value_per_patient_item(_t(spark, data_dir).labevents)


def _feature_inputs(t):
    return (t.patients, t.admissions, t.icustays, t.diagnoses_icd, t.prescriptions,
            t.procedureevents, t.labevents, t.chartevents)


def feature_table_unfilled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table before median filling, with each patient's pair weight."""
    return features.feature_table_unfilled(*_feature_inputs(_t(spark, data_dir)))


def feature_fill_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact medians that fill the vital signs and laboratory values."""
    t = _t(spark, data_dir)
    inputs = features.fill_inputs(t.patients, t.admissions, t.icustays, t.labevents, t.chartevents)
    work_root(spark)
    return features.fill_medians(inputs.checkpoint())  # read for the medians and for the counts


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The filled 25-column feature table as a plan (not written)."""
    return features.build_feature_table(*_feature_inputs(_t(spark, data_dir)))


def build_feature_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the feature table, write it as a header CSV folder, and return the
    table read back under its declared schema."""
    out_dir = out_dir or work_path(spark, data_dir, "feature_table_csv")
    write_csv_folder(feature_table(spark, data_dir), out_dir)
    return read_feature_csv(spark, out_dir)


def feature_table_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table after a round trip through its CSV folder."""
    return build_feature_table(spark, data_dir)


def refresh_feature_table(spark: SparkSession, data_dir: str, state_dir: str) -> DataFrame:
    """Bring the feature table stored in ``state_dir`` up to date with the
    clinical tables in ``data_dir`` (a first run builds it); see
    :mod:`intensiva.operators.refresh`."""
    t = _t(spark, data_dir)
    return refresh.refresh_feature_table(
        dict(zip(refresh.SOURCE_TABLES, _feature_inputs(t))), state_dir)


def feature_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.feature_table_profile(feature_table(spark, data_dir))


def feature_table_from_csv(spark: SparkSession, csv_dir: str, out_dir: str | None = None) -> DataFrame:
    """The feature table built from header CSV files, whose row order is the feed order.

    The tables are written under their declared types first, with each row's feed
    position, so the CSV text is read once."""
    typed_dir = work_path(spark, csv_dir, "typed_csv", uuid.uuid4().hex)
    tables = clinical_tables(spark, csv_dir, "csv")
    for name in refresh.SOURCE_TABLES:
        tables.raw(name).write.parquet(f"{typed_dir}/{name}.parquet")
    return build_feature_table(spark, typed_dir, out_dir)


def adjusted_treatment_mortality(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mortality of ICU patients by treatment, adjusted for case mix; also writes how
    alike the groups are before and after weighting."""
    out_dir = out_dir or work_path(spark, data_dir, "adjusted_mortality")
    patients = feature_table(spark, data_dir).join(icu_cohort(spark, data_dir), "subject_id", "left_semi").checkpoint()
    weighted, prep = adjustment.treatment_weights(patients)
    write_version(adjustment.covariate_balance(weighted, prep.features).coalesce(1), f"{out_dir}/balance")
    write_version(adjustment.adjusted_mortality(weighted).coalesce(1), f"{out_dir}/mortality")
    return read_latest(spark, f"{out_dir}/mortality")


# ---------------------------------------------------------------- patients' courses

def first_day_features(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return courses.first_day_features(t.icustays, t.labevents, t.chartevents)


def ventilation_hours_per_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    return courses.ventilation_hours_per_stay(_t(spark, data_dir).procedureevents)


def icu_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return courses.icu_survival_curve(t.patients, t.admissions, t.icustays)


def patient_event_timeline(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the events of all patients in order of patient and time, and return them."""
    out_dir = out_dir or work_path(spark, data_dir, "timeline")
    t = _t(spark, data_dir)
    write_version(courses.patient_event_timeline(
        t.patients, t.admissions, t.icustays, t.prescriptions, t.procedureevents, t.labevents,
        t.chartevents), out_dir)
    return read_latest(spark, out_dir)


def last_labs_before_icu(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return pathways.last_labs_before_icu(t.icustays, t.labevents)


def hospital_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return pathways.hospital_readmissions(t.admissions, t.icustays)


def care_unit_paths(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write how often units follow each other, and return what to expect from each unit."""
    out_dir = out_dir or work_path(spark, data_dir, "unit_transitions")
    t = _t(spark, data_dir)
    write_version(pathways.unit_transitions(t.admissions, t.icustays).coalesce(1), out_dir)
    return pathways.care_unit_paths(read_latest(spark, out_dir))


# ---------------------------------------------------------------- data quality

def ingest_clinical_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Report rows read and unparsable times per table, and write the typed
    tables and the quarantine table for later jobs."""
    return ingest(spark, data_dir, out_dir or work_path(spark, data_dir, "typed"))


def quarantine_bad_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unparsable time texts of all tables, written beside the typed tables."""
    folder = work_path(spark, data_dir, "typed", "_quarantine")
    write_version(quality.quarantine_bad_times(_t(spark, data_dir)), folder)
    return read_latest(spark, folder)


def referential_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.referential_integrity(_t(spark, data_dir))


def feed_replay_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.feed_replay_counts(_t(spark, data_dir))


def death_record_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return quality.death_record_conflicts(t.admissions, t.icustays)


def feed_lateness_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.feed_lateness_by_hour(_t(spark, data_dir).chartevents)


# ---------------------------------------------------------------- the report

def mortality_report_sections(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Each summary of the descriptive report, by name."""
    return {
        "overview": icu_overview(spark, data_dir),
        "gender": gender_distribution(spark, data_dir),
        "diagnosis": diagnosis_categories(spark, data_dir),
        "vasopressor": vasopressor_mortality(spark, data_dir),
        "ventilation": ventilation_mortality(spark, data_dir),
        "rrt": rrt_mortality(spark, data_dir),
        "death_class": mortality_breakdown(spark, data_dir),
        "survival": overall_survival(spark, data_dir),
        "icu_los_histogram": icu_los_histogram(spark, data_dir),
        "icu_los_density": icu_los_density(spark, data_dir),
    }


def mortality_report_long(sections: dict[str, DataFrame]) -> DataFrame:
    """The report sections as one (section, label, measure, value) table."""
    long = summaries.long_form
    parts = [
        long(sections["overview"], "overview", F.lit("all"),
             ["patients", "deaths", "survivors", "mortality_pct", "mean_icu_days"]),
        long(sections["gender"], "gender", "gender", ["n"]),
        long(sections["diagnosis"], "diagnosis", "category", ["patients"]),
        long(sections["vasopressor"], "vasopressor", "group", ["patients", "deaths", "mortality_pct"]),
        long(sections["ventilation"], "ventilation", "group", ["patients", "deaths", "mortality_pct"]),
        long(sections["rrt"], "rrt", "group", ["patients", "deaths", "mortality_pct"]),
        long(sections["death_class"], "death_class", "category", ["n"]),
        long(sections["survival"], "survival", "status", ["n"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def mortality_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every report summary (and the histogram and density data) to the
    report folder and return the report as one long table."""
    out_dir = out_dir or work_path(spark, data_dir, "report")
    sections = mortality_report_sections(spark, data_dir)
    written = {}
    for name, df in sections.items():
        # each summary is a handful of labelled rows: one file per summary
        write_version(df.coalesce(1), os.path.join(out_dir, name))
        written[name] = read_latest(spark, os.path.join(out_dir, name))
    write_version(mortality_report_long(written).coalesce(1), os.path.join(out_dir, "report_long"))
    return read_latest(spark, os.path.join(out_dir, "report_long"))
