"""Reference SQL (DuckDB) for the jobs on patients' courses, over the raw tables."""

from intensiva.sources.typed_sql import TYPED_TABLES_CTE, parse_date_sql, parse_datetime_sql

FIRST_DAY_FEATURES_SQL = TYPED_TABLES_CTE + """,
vals AS (
  SELECT subject_id, charttime, itemid, valuenum FROM chartevents WHERE itemid IN (220045, 220210)
  UNION ALL
  SELECT subject_id, charttime, itemid, valuenum FROM labevents WHERE itemid IN (50813, 50912, 50885))
SELECT s.stay_id, s.subject_id, s.hadm_id,
  min(v.valuenum) FILTER (v.itemid = 220045) AS heart_rate_min,
  max(v.valuenum) FILTER (v.itemid = 220045) AS heart_rate_max,
  min(v.valuenum) FILTER (v.itemid = 220210) AS respiratory_rate_min,
  max(v.valuenum) FILTER (v.itemid = 220210) AS respiratory_rate_max,
  max(v.valuenum) FILTER (v.itemid = 50813) AS lactate_max,
  max(v.valuenum) FILTER (v.itemid = 50912) AS creatinine_max,
  max(v.valuenum) FILTER (v.itemid = 50885) AS bilirubin_total_max
FROM stays s LEFT JOIN vals v
  ON v.subject_id = s.subject_id AND v.charttime >= s.intime
 AND v.charttime < s.intime + INTERVAL 24 HOURS AND NOT isnan(v.valuenum)
WHERE s.intime IS NOT NULL
GROUP BY s.stay_id, s.subject_id, s.hadm_id, s.row_ord
"""

# Counts covered time between neighbouring start and end points instead of merging spans.
VENTILATION_HOURS_PER_STAY_SQL = """
WITH spans AS (
  SELECT DISTINCT stay_id, starttime, endtime FROM procedureevents
  WHERE stay_id IS NOT NULL AND lower(ordercategoryname) LIKE '%ventilation%' AND endtime > starttime),
points AS (
  SELECT stay_id, t, sum(step) AS step FROM (
    SELECT stay_id, starttime AS t, 1 AS step FROM spans
    UNION ALL SELECT stay_id, endtime, -1 FROM spans) GROUP BY stay_id, t),
levels AS (
  SELECT stay_id, t, sum(step) OVER w AS open, lead(t) OVER w AS next_t,
         coalesce(sum(step) OVER (PARTITION BY stay_id ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM points WINDOW w AS (PARTITION BY stay_id ORDER BY t))
SELECT stay_id,
  sum(CASE WHEN open > 0 THEN epoch_us(next_t) - epoch_us(t) ELSE 0 END) / 3600000000.0 AS ventilation_hours,
  count(*) FILTER (open > 0 AND before = 0) AS episodes, min(t) AS first_start
FROM levels GROUP BY stay_id
"""

ICU_SURVIVAL_CURVE_SQL = TYPED_TABLES_CTE + """,
contacts AS (
  SELECT subject_id, CAST(intime AS DATE) AS d FROM stays
  UNION ALL SELECT subject_id, CAST(outtime AS DATE) FROM stays
  UNION ALL SELECT subject_id, CAST(dischtime AS DATE) FROM adm),
followed AS (
  SELECT p.subject_id, CAST(p.dod AS DATE) AS dod,
    (SELECT min(CAST(s.intime AS DATE)) FROM stays s WHERE s.subject_id = p.subject_id) AS entry,
    (SELECT max(c.d) FROM contacts c WHERE c.subject_id = p.subject_id) + 365 AS until
  FROM pat p),
ends AS (
  SELECT CASE WHEN dod <= until THEN dod - entry ELSE until - entry END AS day,
    coalesce(dod <= until, false) AS dies
  FROM followed WHERE entry IS NOT NULL AND (dod IS NULL OR dod >= entry)),
death_days AS (SELECT day, count(*) AS deaths FROM ends WHERE dies GROUP BY day),
risks AS (
  SELECT d.day, (SELECT count(*) FROM ends e WHERE e.day >= d.day) AS at_risk, d.deaths FROM death_days d)
SELECT CAST(day AS INTEGER) AS day, at_risk, deaths,
  product(1 - deaths / at_risk) OVER (ORDER BY day) AS survival FROM risks
"""

PATIENT_EVENT_TIMELINE_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT subject_id, {parse_datetime_sql('admittime')} AS event_time, 'admission' AS event_type,
         admission_type AS code, CAST(NULL AS DOUBLE) AS value, CAST(NULL AS VARCHAR) AS value_text FROM admissions
  UNION ALL SELECT subject_id, {parse_datetime_sql('dischtime')}, 'discharge', discharge_location, NULL, NULL FROM admissions
  UNION ALL SELECT subject_id, {parse_datetime_sql('deathtime')}, 'hospital_death', NULL, NULL, NULL FROM admissions
  UNION ALL SELECT subject_id, {parse_datetime_sql('intime')}, 'icu_in', first_careunit, NULL, NULL FROM icustays
  UNION ALL SELECT subject_id, {parse_datetime_sql('outtime')}, 'icu_out', last_careunit, NULL, NULL FROM icustays
  UNION ALL SELECT subject_id, {parse_date_sql('dod')}, 'death', NULL, NULL, NULL FROM patients
  UNION ALL SELECT subject_id, starttime, 'drug', drug, NULL, NULL FROM prescriptions
  UNION ALL SELECT subject_id, starttime, 'procedure', ordercategoryname,
                   CASE WHEN NOT isnan(value) THEN value END, NULL FROM procedureevents
  UNION ALL SELECT subject_id, charttime, 'lab', CAST(itemid AS VARCHAR),
                   CASE WHEN NOT isnan(valuenum) THEN valuenum END, value FROM labevents
  UNION ALL SELECT subject_id, charttime, 'reading', CAST(itemid AS VARCHAR),
                   CASE WHEN NOT isnan(valuenum) THEN valuenum END, value FROM chartevents)
WHERE event_time IS NOT NULL
"""
