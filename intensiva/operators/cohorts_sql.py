"""Reference SQL (DuckDB) for the cohort and outcome jobs, over the raw tables."""

from intensiva.sources.typed_sql import TYPED_TABLES_CTE, days_sql

HOSPITAL_LOS_PER_ADMISSION_SQL = TYPED_TABLES_CTE + f"""
SELECT row_ord, subject_id, hadm_id, {days_sql('admittime', 'dischtime')} AS hospital_los FROM adm
"""

ICU_LOS_PER_STAY_SQL = TYPED_TABLES_CTE + f"""
SELECT stay_id, subject_id, hadm_id, {days_sql('intime', 'outtime')} AS icu_los FROM stays
"""

ICU_COHORT_SQL = TYPED_TABLES_CTE + "SELECT subject_id FROM cohort"

ICU_DEATHS_SQL = TYPED_TABLES_CTE + "SELECT subject_id FROM icu_dead"

HOSPITAL_DEATHS_SQL = TYPED_TABLES_CTE + "SELECT subject_id FROM hosp_dead"

ONE_YEAR_DEATHS_SQL = TYPED_TABLES_CTE + "SELECT subject_id FROM year_dead"

ONE_YEAR_DEATHS_EXCLUSIVE_SQL = TYPED_TABLES_CTE + """
SELECT subject_id FROM year_dead
WHERE subject_id NOT IN (SELECT subject_id FROM icu_dead)
  AND subject_id NOT IN (SELECT subject_id FROM hosp_dead)
"""

OUTCOME_LABELS_SQL = TYPED_TABLES_CTE + """
SELECT subject_id, morte_na_uti, morte_hospitalar, morte_1ano,
  CAST(morte_na_uti + morte_hospitalar + morte_1ano > 0 AS INTEGER) AS mortalidade_total,
  CAST(morte_na_uti + morte_hospitalar + morte_1ano > 0 AS INTEGER) AS target
FROM labels
"""

LATEST_ADMISSION_PER_PATIENT_SQL = TYPED_TABLES_CTE + """
SELECT subject_id, hadm_id, row_ord, admittime, dischtime, hospital_expire_flag FROM last_adm
"""

LATEST_STAY_PER_PATIENT_SQL = TYPED_TABLES_CTE + """
SELECT subject_id, stay_id, hadm_id, row_ord, intime, outtime FROM last_stay
"""
