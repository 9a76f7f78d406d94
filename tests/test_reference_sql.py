"""Each job against its reference SQL, evaluated by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from intensiva.operators import (
    cohorts_sql, courses_sql, diagnoses_sql, features_sql, pathways_sql, quality_sql, summaries_sql,
    treatments_sql)
from intensiva.plans import clinical
from intensiva.streaming import jobs as streams
from intensiva.streaming import jobs_sql as streams_sql
from tests.conftest import assert_same_rows

CASES = [
    (clinical.hospital_los_per_admission, cohorts_sql.HOSPITAL_LOS_PER_ADMISSION_SQL),
    (clinical.icu_los_per_stay, cohorts_sql.ICU_LOS_PER_STAY_SQL),
    (clinical.icu_cohort, cohorts_sql.ICU_COHORT_SQL),
    (clinical.icu_deaths, cohorts_sql.ICU_DEATHS_SQL),
    (clinical.hospital_deaths, cohorts_sql.HOSPITAL_DEATHS_SQL),
    (clinical.one_year_deaths, cohorts_sql.ONE_YEAR_DEATHS_SQL),
    (clinical.one_year_deaths_exclusive, cohorts_sql.ONE_YEAR_DEATHS_EXCLUSIVE_SQL),
    (clinical.outcome_labels, cohorts_sql.OUTCOME_LABELS_SQL),
    (clinical.latest_admission_per_patient, cohorts_sql.LATEST_ADMISSION_PER_PATIENT_SQL),
    (clinical.latest_stay_per_patient, cohorts_sql.LATEST_STAY_PER_PATIENT_SQL),
    (clinical.utilization_features, features_sql.UTILIZATION_FEATURES_SQL),
    (clinical.time_to_icu, features_sql.TIME_TO_ICU_SQL),
    (clinical.lab_statistics, features_sql.LAB_STATISTICS_SQL),
    (clinical.lab_statistics_by_item, features_sql.LAB_STATISTICS_BY_ITEM_SQL),
    (clinical.first_vitals, features_sql.FIRST_VITALS_SQL),
    (clinical.first_labs, features_sql.FIRST_LABS_SQL),
    (clinical.first_labs_as_shipped, features_sql.FIRST_LABS_AS_SHIPPED_SQL),
    (clinical.first_value_per_patient_item, features_sql.FIRST_VALUE_PER_PATIENT_ITEM_SQL),
    (clinical.feature_fill_medians, features_sql.FEATURE_FILL_MEDIANS_SQL),
    (clinical.build_feature_table, features_sql.FEATURE_TABLE_SQL),
    (clinical.feature_table_unfilled, features_sql.FEATURE_TABLE_UNFILLED_SQL),
    (clinical.treatment_flags, treatments_sql.TREATMENT_FLAGS_SQL),
    (clinical.vasopressor_mortality, treatments_sql.VASOPRESSOR_MORTALITY_SQL),
    (clinical.ventilation_mortality, treatments_sql.VENTILATION_MORTALITY_SQL),
    (clinical.rrt_mortality, treatments_sql.RRT_MORTALITY_SQL),
    (clinical.treatment_target_rates, treatments_sql.TREATMENT_TARGET_RATES_SQL),
    (clinical.diagnosis_title_categories, diagnoses_sql.DIAGNOSIS_TITLE_CATEGORIES_SQL),
    (clinical.diagnosis_categories, diagnoses_sql.DIAGNOSIS_CATEGORIES_SQL),
    (clinical.diagnosis_category_mortality, diagnoses_sql.DIAGNOSIS_CATEGORY_MORTALITY_SQL),
    (clinical.icu_overview, summaries_sql.ICU_OVERVIEW_SQL),
    (clinical.stay_los_by_careunit, summaries_sql.STAY_LOS_BY_CAREUNIT_SQL),
    (clinical.gender_distribution, summaries_sql.GENDER_DISTRIBUTION_SQL),
    (clinical.gender_mortality, summaries_sql.GENDER_MORTALITY_SQL),
    (clinical.icu_death_counts, summaries_sql.ICU_DEATH_COUNTS_SQL),
    (clinical.icu_death_counts_by_patient, summaries_sql.ICU_DEATH_COUNTS_BY_PATIENT_SQL),
    (clinical.mortality_breakdown, summaries_sql.MORTALITY_BREAKDOWN_SQL),
    (clinical.overall_survival, summaries_sql.OVERALL_SURVIVAL_SQL),
    (clinical.icu_los_histogram, summaries_sql.ICU_LOS_HISTOGRAM_SQL),
    (clinical.icu_los_density, summaries_sql.ICU_LOS_DENSITY_SQL),
    (clinical.first_day_features, courses_sql.FIRST_DAY_FEATURES_SQL),
    (clinical.ventilation_hours_per_stay, courses_sql.VENTILATION_HOURS_PER_STAY_SQL),
    (clinical.icu_survival_curve, courses_sql.ICU_SURVIVAL_CURVE_SQL),
    (clinical.patient_event_timeline, courses_sql.PATIENT_EVENT_TIMELINE_SQL),
    (clinical.last_labs_before_icu, pathways_sql.LAST_LABS_BEFORE_ICU_SQL),
    (clinical.hospital_readmissions, pathways_sql.HOSPITAL_READMISSIONS_SQL),
    (clinical.ingest_clinical_tables, quality_sql.INGEST_CLINICAL_TABLES_SQL),
    (clinical.quarantine_bad_times, quality_sql.QUARANTINE_BAD_TIMES_SQL),
    (clinical.referential_integrity_report, quality_sql.REFERENTIAL_INTEGRITY_REPORT_SQL),
    (clinical.death_record_conflicts, quality_sql.DEATH_RECORD_CONFLICTS_SQL),
    (clinical.feed_lateness_by_hour, quality_sql.FEED_LATENESS_BY_HOUR_SQL),
    (clinical.feed_replay_counts, quality_sql.FEED_REPLAY_COUNTS_SQL),
    (streams.stream_lab_statistics, streams_sql.STREAM_LAB_STATISTICS_SQL),
    (streams.stream_feed_lateness_by_hour, streams_sql.STREAM_FEED_LATENESS_BY_HOUR_SQL),
    (streams.stream_icu_deaths, streams_sql.STREAM_ICU_DEATHS_SQL),
    (streams.stream_ingest_labevents, streams_sql.STREAM_INGEST_LABEVENTS_SQL),
    (streams.stream_ingest_chartevents, streams_sql.STREAM_INGEST_CHARTEVENTS_SQL),
    (streams.stream_first_labs, streams_sql.STREAM_FIRST_LABS_SQL),
    (streams.stream_first_vitals, streams_sql.STREAM_FIRST_VITALS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, duck, sample_dir, job, sql):
    assert_same_rows(job(spark, sample_dir), duck.execute(sql).df())
