"""Reference SQL (DuckDB) for the data-quality reports, over the raw tables."""

from intensiva.sources.schemas import RAW_SCHEMAS
from intensiva.sources.typed_sql import (
    TYPED_TABLES_CTE, parse_date_sql, parse_datetime_sql)


def _bad(col: str, parse) -> str:
    return f"count(*) FILTER (WHERE {col} IS NOT NULL AND ({parse(col)}) IS NULL)"


INGEST_CLINICAL_TABLES_SQL = f"""
SELECT 'patients' AS table_name, count(*) AS rows_read, {_bad('dod', parse_date_sql)} AS bad_times
FROM patients
UNION ALL SELECT 'admissions', count(*), {_bad('admittime', parse_datetime_sql)}
  + {_bad('dischtime', parse_datetime_sql)} + {_bad('deathtime', parse_datetime_sql)} FROM admissions
UNION ALL SELECT 'icustays', count(*), {_bad('intime', parse_datetime_sql)}
  + {_bad('outtime', parse_datetime_sql)} FROM icustays
UNION ALL SELECT 'd_icd_diagnoses', count(*), 0 FROM d_icd_diagnoses
UNION ALL SELECT 'diagnoses_icd', count(*), 0 FROM diagnoses_icd
UNION ALL SELECT 'prescriptions', count(*), 0 FROM prescriptions
UNION ALL SELECT 'procedureevents', count(*), 0 FROM procedureevents
UNION ALL SELECT 'labevents', count(*), 0 FROM labevents
UNION ALL SELECT 'chartevents', count(*), 0 FROM chartevents
"""


def _quarantine(table: str, col: str, key: str, parse) -> str:
    return (f"SELECT '{table}' AS table_name, '{col}' AS column_name, "
            f"CAST({key} AS BIGINT) AS row_key, {col} AS raw_text FROM {table} "
            f"WHERE {col} IS NOT NULL AND ({parse(col)}) IS NULL")


QUARANTINE_BAD_TIMES_SQL = "\nUNION ALL ".join([
    _quarantine("admissions", "admittime", "row_ord", parse_datetime_sql),
    _quarantine("admissions", "dischtime", "row_ord", parse_datetime_sql),
    _quarantine("admissions", "deathtime", "row_ord", parse_datetime_sql),
    _quarantine("icustays", "intime", "row_ord", parse_datetime_sql),
    _quarantine("icustays", "outtime", "row_ord", parse_datetime_sql),
    _quarantine("patients", "dod", "subject_id", parse_date_sql),
])


def _integrity(child: str, col: str, parent: str, pcol: str) -> str:
    return f"""SELECT '{child}.{col}' AS child, '{parent}.{pcol}' AS parent,
  count(*) AS rows_checked,
  count(*) FILTER (WHERE {col} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL))
    AS orphan_rows,
  count(DISTINCT {col}) FILTER (WHERE {col} NOT IN (
    SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)) AS orphan_values
FROM {child} WHERE {col} IS NOT NULL"""


REFERENTIAL_INTEGRITY_REPORT_SQL = "\nUNION ALL ".join(
    [_integrity(c, "subject_id", "patients", "subject_id")
     for c in ("admissions", "icustays", "diagnoses_icd", "prescriptions", "procedureevents",
               "labevents", "chartevents")]
    + [_integrity(c, "hadm_id", "admissions", "hadm_id")
       for c in ("icustays", "diagnoses_icd", "prescriptions", "procedureevents", "labevents",
                 "chartevents")]
    + [_integrity(c, "stay_id", "icustays", "stay_id") for c in ("procedureevents", "chartevents")]
    + ["""SELECT 'diagnoses_icd.icd_code' AS child, 'd_icd_diagnoses.icd_code' AS parent,
  count(*) AS rows_checked, count(*) FILTER (WHERE p.icd_code IS NULL) AS orphan_rows,
  count(DISTINCT (d.icd_code, d.icd_version)) FILTER (WHERE p.icd_code IS NULL) AS orphan_values
FROM diagnoses_icd d LEFT JOIN (SELECT DISTINCT icd_code, icd_version FROM d_icd_diagnoses) p
  ON d.icd_code = p.icd_code AND d.icd_version = p.icd_version
WHERE d.icd_code IS NOT NULL AND d.icd_version IS NOT NULL"""])

DEATH_RECORD_CONFLICTS_SQL = TYPED_TABLES_CTE + """
SELECT 'admissions' AS table_name, row_ord, 'flag_without_deathtime' AS issue, subject_id, hadm_id
FROM adm WHERE hospital_expire_flag = 1 AND deathtime IS NULL
UNION ALL
SELECT 'admissions', row_ord, 'deathtime_without_flag', subject_id, hadm_id
FROM adm WHERE hospital_expire_flag = 0 AND deathtime IS NOT NULL
UNION
SELECT 'icustays', s.row_ord, 'stay_before_admission', s.subject_id, s.hadm_id
FROM stays s JOIN adm a ON s.subject_id = a.subject_id AND s.hadm_id = a.hadm_id
WHERE s.intime < a.admittime
UNION
SELECT 'icustays', s.row_ord, 'stay_after_discharge', s.subject_id, s.hadm_id
FROM stays s JOIN adm a ON s.subject_id = a.subject_id AND s.hadm_id = a.hadm_id
WHERE s.outtime > a.dischtime
"""

FEED_LATENESS_BY_HOUR_SQL = """
SELECT date_trunc('hour', storetime) AS hour_start, count(*) AS rows_stored,
  count(*) FILTER (WHERE epoch_us(storetime) - epoch_us(charttime) > 3600000000) AS late_rows,
  max((epoch_us(storetime) - epoch_us(charttime)) / 3600000000.0) AS max_delay_hours
FROM chartevents WHERE storetime IS NOT NULL GROUP BY 1
"""


def _feed_counts_sql(table: str, columns: list[str], event_time: str) -> str:
    others = ", ".join(c for c in columns if c != "row_ord")
    return f"""
SELECT '{table}' AS table_name, count(*) AS rows_read,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT {others} FROM {table})) AS replays,
  count(*) FILTER (WHERE t < prior_max) AS late_rows
FROM (SELECT {event_time} AS t,
        max({event_time}) OVER (ORDER BY row_ord
          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
      FROM {table})"""


FEED_REPLAY_COUNTS_SQL = " UNION ALL ".join([
    _feed_counts_sql("admissions", [f.name for f in RAW_SCHEMAS["admissions"].fields],
                     parse_datetime_sql("admittime")),
    _feed_counts_sql("icustays", [f.name for f in RAW_SCHEMAS["icustays"].fields],
                     parse_datetime_sql("intime")),
    _feed_counts_sql("labevents", [f.name for f in RAW_SCHEMAS["labevents"].fields],
                     "storetime"),
    _feed_counts_sql("chartevents", [f.name for f in RAW_SCHEMAS["chartevents"].fields],
                     "storetime"),
])
