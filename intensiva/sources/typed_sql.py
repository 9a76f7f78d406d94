"""DuckDB SQL that types the raw clinical tables the same way the catalog does.

Used by the reference queries that check the Spark jobs: time texts are
accepted only in their exact form and only as real calendar instants.
"""

DATETIME_REGEX = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
DATE_REGEX = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def parse_datetime_sql(col: str) -> str:
    """DuckDB expression: the parsed timestamp of a datetime text, or NULL."""
    return (f"CASE WHEN regexp_full_match({col}, '{DATETIME_REGEX}') "
            f"THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END")


def parse_date_sql(col: str) -> str:
    """DuckDB expression: midnight of a date text, or NULL."""
    return (f"CASE WHEN regexp_full_match({col}, '{DATE_REGEX}') "
            f"THEN CAST(try_strptime({col}, '%Y-%m-%d') AS TIMESTAMP) END")


def days_sql(start: str, end: str) -> str:
    """DuckDB expression: signed fractional days from ``start`` to ``end``."""
    return f"((epoch_us({end}) - epoch_us({start})) / 86400000000.0)"


# Typed views of admissions, ICU stays and patients, as WITH-clause entries.
TYPED_TABLES_CTE = f"""
WITH adm AS (
  SELECT subject_id, hadm_id, row_ord, hospital_expire_flag,
         {parse_datetime_sql('admittime')} AS admittime,
         {parse_datetime_sql('dischtime')} AS dischtime,
         {parse_datetime_sql('deathtime')} AS deathtime
  FROM admissions),
stays AS (
  SELECT subject_id, hadm_id, stay_id, row_ord,
         {parse_datetime_sql('intime')} AS intime,
         {parse_datetime_sql('outtime')} AS outtime
  FROM icustays),
pat AS (
  SELECT subject_id, gender, anchor_age, {parse_date_sql('dod')} AS dod FROM patients),
cohort AS (
  SELECT DISTINCT subject_id FROM adm WHERE subject_id IN (SELECT subject_id FROM stays)),
icu_dead AS (
  SELECT DISTINCT s.subject_id FROM stays s JOIN adm a
    ON s.subject_id = a.subject_id AND s.hadm_id = a.hadm_id
  WHERE a.deathtime IS NOT NULL AND s.intime IS NOT NULL AND s.outtime IS NOT NULL
    AND a.deathtime BETWEEN s.intime AND s.outtime),
hosp_dead AS (
  SELECT DISTINCT subject_id FROM adm
  WHERE hospital_expire_flag = 1
    AND subject_id IN (SELECT subject_id FROM stays)
    AND subject_id NOT IN (SELECT subject_id FROM icu_dead)),
last_adm AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY subject_id
      ORDER BY dischtime DESC NULLS LAST, row_ord) AS rn FROM adm) WHERE rn = 1),
last_stay AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY subject_id
      ORDER BY outtime DESC NULLS LAST, row_ord) AS rn FROM stays) WHERE rn = 1),
year_dead AS (
  SELECT DISTINCT a.subject_id FROM last_adm a
  JOIN last_stay s ON a.subject_id = s.subject_id
  JOIN pat p ON a.subject_id = p.subject_id
  WHERE a.hospital_expire_flag = 0 AND a.dischtime IS NOT NULL AND s.outtime IS NOT NULL
    AND p.dod IS NOT NULL AND p.dod > s.outtime
    AND floor({days_sql('a.dischtime', 'p.dod')}) <= 365),
labels AS (
  SELECT p.subject_id,
    CAST(p.subject_id IN (SELECT subject_id FROM icu_dead) AS INTEGER) AS morte_na_uti,
    CAST(p.subject_id IN (SELECT subject_id FROM hosp_dead) AS INTEGER) AS morte_hospitalar,
    CAST(p.subject_id IN (SELECT subject_id FROM year_dead) AS INTEGER) AS morte_1ano
  FROM pat p)
"""
