"""Reference SQL (DuckDB) for the report summaries, over the raw tables."""

from intensiva.sources.typed_sql import TYPED_TABLES_CTE, days_sql, parse_datetime_sql

ICU_OVERVIEW_SQL = TYPED_TABLES_CTE + f"""
SELECT (SELECT count(*) FROM cohort) AS patients, (SELECT count(*) FROM icu_dead) AS deaths,
  (SELECT count(*) FROM cohort) - (SELECT count(*) FROM icu_dead) AS survivors,
  100.0 * (SELECT count(*) FROM icu_dead) / nullif((SELECT count(*) FROM cohort), 0)
    AS mortality_pct,
  (SELECT avg({days_sql('intime', 'outtime')}) FROM stays) AS mean_icu_days
"""

GENDER_DISTRIBUTION_SQL = """
SELECT gender, count(*) AS n FROM patients WHERE gender IS NOT NULL GROUP BY gender
"""

GENDER_MORTALITY_SQL = TYPED_TABLES_CTE + """
SELECT p.gender, count(*) AS patients,
  count(*) FILTER (WHERE l.morte_na_uti + l.morte_hospitalar + l.morte_1ano > 0) AS deaths,
  100.0 * count(*) FILTER (WHERE l.morte_na_uti + l.morte_hospitalar + l.morte_1ano > 0)
    / count(*) AS mortality_pct
FROM pat p JOIN labels l USING (subject_id) GROUP BY p.gender
"""

ICU_DEATH_COUNTS_BY_PATIENT_SQL = TYPED_TABLES_CTE + """
SELECT CAST(subject_id IN (SELECT subject_id FROM icu_dead) AS INTEGER) AS died_in_icu,
  count(*) AS n
FROM cohort GROUP BY 1
"""

ICU_DEATH_COUNTS_SQL = TYPED_TABLES_CTE + """
SELECT CAST(c.subject_id IN (SELECT subject_id FROM icu_dead) AS INTEGER) AS died_in_icu,
  CAST(sum(a.n * s.n) AS BIGINT) AS n
FROM cohort c
JOIN (SELECT subject_id, count(*) AS n FROM adm GROUP BY 1) a USING (subject_id)
JOIN (SELECT subject_id, count(*) AS n FROM stays GROUP BY 1) s USING (subject_id)
GROUP BY 1
"""

MORTALITY_BREAKDOWN_SQL = TYPED_TABLES_CTE + """
SELECT 'Mortes Intra-UTI' AS category, (SELECT count(*) FROM icu_dead) AS n
UNION ALL SELECT 'Mortes Hospitalares', (SELECT count(*) FROM hosp_dead)
UNION ALL SELECT 'Mortes em até 1 Ano', (SELECT count(*) FROM year_dead
  WHERE subject_id NOT IN (SELECT subject_id FROM icu_dead)
    AND subject_id NOT IN (SELECT subject_id FROM hosp_dead))
"""

OVERALL_SURVIVAL_SQL = TYPED_TABLES_CTE + """
SELECT CASE WHEN morte_na_uti + morte_hospitalar + morte_1ano > 0 THEN 'Mortos' ELSE 'Vivos' END
  AS status, count(*) AS n
FROM labels GROUP BY 1
"""

ICU_LOS_HISTOGRAM_SQL = TYPED_TABLES_CTE + f"""
, v AS (SELECT {days_sql('intime', 'outtime')} AS x FROM stays),
b AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
      FROM v WHERE x IS NOT NULL HAVING count(x) > 0),
bins AS (SELECT i AS bin, lo + (i - 1) * ((hi - lo) / 30) AS lower, lo + i * ((hi - lo) / 30) AS upper
         FROM b, range(1, 31) t(i))
SELECT CAST(bins.bin AS INTEGER) AS bin, bins.lower, bins.upper,
  (SELECT count(*) FROM v WHERE v.x >= bins.lower
     AND (v.x < bins.upper OR (bins.bin = 30 AND v.x <= (SELECT hi FROM b)))) AS n
FROM bins
"""

STAY_LOS_BY_CAREUNIT_SQL = f"""
WITH st AS (
  SELECT subject_id, hadm_id, stay_id, first_careunit,
         {parse_datetime_sql('intime')} AS intime, {parse_datetime_sql('outtime')} AS outtime
  FROM icustays WHERE first_careunit IS NOT NULL),
ad AS (
  SELECT subject_id, hadm_id, {parse_datetime_sql('deathtime')} AS deathtime FROM admissions),
per_stay AS (
  SELECT first_careunit, stay_id, max({days_sql('intime', 'outtime')}) AS icu_los
  FROM st GROUP BY first_careunit, stay_id),
died AS (
  SELECT DISTINCT s.first_careunit, s.subject_id FROM st s JOIN ad a
    ON s.subject_id = a.subject_id AND s.hadm_id = a.hadm_id
  WHERE a.deathtime IS NOT NULL AND s.intime IS NOT NULL AND s.outtime IS NOT NULL
    AND a.deathtime BETWEEN s.intime AND s.outtime)
SELECT u.first_careunit, u.stays, p.patients, u.mean_icu_days, u.median_icu_days,
  coalesce(d.n, 0) AS icu_deaths, 100.0 * coalesce(d.n, 0) / p.patients AS mortality_pct
FROM (SELECT first_careunit, count(*) AS stays, avg(icu_los) AS mean_icu_days,
             median(icu_los) AS median_icu_days
      FROM per_stay GROUP BY first_careunit) u
JOIN (SELECT first_careunit, count(DISTINCT subject_id) AS patients
      FROM st GROUP BY first_careunit) p USING (first_careunit)
LEFT JOIN (SELECT first_careunit, count(*) AS n FROM died GROUP BY first_careunit) d
  USING (first_careunit)
"""

ICU_LOS_DENSITY_SQL = TYPED_TABLES_CTE + f""",
v AS (SELECT {days_sql('intime', 'outtime')} AS x FROM stays
      WHERE {days_sql('intime', 'outtime')} IS NOT NULL),
s AS (SELECT count(*) AS n, min(x) AS lo, max(x) AS hi,
             stddev_samp(x) * pow(count(*), -0.2) AS h FROM v),
p AS (SELECT * FROM s WHERE n >= 2 AND h > 0 AND hi > lo),
g AS (SELECT range AS point FROM range(200))
SELECT CAST(g.point AS INTEGER) AS point, p.lo + g.point * (p.hi - p.lo) / 199 AS x,
  (p.n * (p.hi - p.lo) / 30) / (p.n * p.h)
    * sum(exp(-0.5 * pow((p.lo + g.point * (p.hi - p.lo) / 199 - v.x) / p.h, 2)))
    / sqrt(2 * pi()) AS y
FROM g CROSS JOIN p CROSS JOIN v
GROUP BY g.point, p.lo, p.hi, p.n, p.h
"""
