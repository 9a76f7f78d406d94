"""Reference SQL (DuckDB) for the jobs on ways into the ICU and back to the hospital, over the raw tables."""

from intensiva.sources.typed_sql import TYPED_TABLES_CTE

LAST_LABS_BEFORE_ICU_SQL = TYPED_TABLES_CTE + """
SELECT DISTINCT s.stay_id, l.itemid, s.subject_id, l.valuenum, l.charttime,
  epoch_us(s.intime - l.charttime) / 3600000000.0 AS hours_before
FROM stays s JOIN labevents l ON l.subject_id = s.subject_id AND l.charttime < s.intime
WHERE l.valuenum IS NOT NULL AND NOT isnan(l.valuenum)
QUALIFY row_number() OVER (PARTITION BY s.stay_id, l.itemid
                           ORDER BY l.charttime DESC, l.labevent_id DESC, l.row_ord) = 1
"""

HOSPITAL_READMISSIONS_SQL = TYPED_TABLES_CTE + """,
one AS (
  SELECT subject_id, hadm_id, min(admittime) AS admittime, max(dischtime) AS dischtime,
         max(hospital_expire_flag) AS died
  FROM adm GROUP BY ALL),
following AS (
  SELECT a.subject_id, a.hadm_id, b.hadm_id AS next_hadm_id,
         epoch_us(b.admittime - a.dischtime) / 86400000000.0 AS days_to_return
  FROM one a LEFT JOIN one b
    ON b.subject_id = a.subject_id AND b.hadm_id <> a.hadm_id AND b.admittime >= a.dischtime
  WHERE a.dischtime IS NOT NULL AND a.died = 0
  QUALIFY row_number() OVER (PARTITION BY a.subject_id, a.hadm_id ORDER BY b.admittime, b.hadm_id) = 1)
SELECT *, CAST(coalesce(days_to_return <= 30, false) AS INT) AS readmitted_30d,
  CAST(EXISTS (SELECT 1 FROM icustays i WHERE i.subject_id = f.subject_id AND i.hadm_id = f.next_hadm_id) AS INT) AS next_has_icu
FROM following f
"""
