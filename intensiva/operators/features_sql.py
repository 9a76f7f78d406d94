"""Reference SQL (DuckDB) for the per-patient feature jobs, over the raw tables."""

from intensiva.operators.treatments_sql import TREATMENT_FLAGS_SQL
from intensiva.sources.typed_sql import TYPED_TABLES_CTE, days_sql

UTILIZATION_FEATURES_SQL = TYPED_TABLES_CTE + f"""
, s AS (
  SELECT subject_id, count(*) AS num_admissoes_uti,
         coalesce(sum(los), 0.0) AS total_icu_los
  FROM (SELECT subject_id, stay_id, max({days_sql('intime', 'outtime')}) AS los
        FROM stays GROUP BY subject_id, stay_id) GROUP BY subject_id),
a AS (
  SELECT subject_id, max({days_sql('admittime', 'dischtime')}) AS duracao_internacao,
         count(DISTINCT hadm_id) AS num_admissoes_hospital
  FROM adm GROUP BY subject_id),
d AS (SELECT subject_id, count(DISTINCT icd_code) AS num_diagnosticos
      FROM diagnoses_icd GROUP BY subject_id),
p AS (SELECT subject_id, count(DISTINCT ordercategoryname) AS num_procedimentos
      FROM procedureevents GROUP BY subject_id),
ids AS (SELECT subject_id FROM s UNION SELECT subject_id FROM a
        UNION SELECT subject_id FROM d UNION SELECT subject_id FROM p)
SELECT ids.subject_id, num_admissoes_uti, total_icu_los, num_diagnosticos, num_procedimentos,
       duracao_internacao, num_admissoes_hospital
FROM ids LEFT JOIN s USING (subject_id) LEFT JOIN a USING (subject_id)
  LEFT JOIN d USING (subject_id) LEFT JOIN p USING (subject_id)
"""

TIME_TO_ICU_SQL = TYPED_TABLES_CTE + f"""
, pairs AS (
  SELECT a.subject_id, a.row_ord AS adm_ord, s.row_ord AS stay_ord,
         {days_sql('a.admittime', 's.intime')} AS wait
  FROM adm a LEFT JOIN stays s ON a.subject_id = s.subject_id AND a.hadm_id = s.hadm_id),
m AS (SELECT median(wait) AS med FROM (SELECT DISTINCT subject_id, wait FROM pairs)
      WHERE wait IS NOT NULL),
firsts AS (
  SELECT subject_id, wait FROM (
    SELECT *, row_number() OVER (PARTITION BY subject_id ORDER BY adm_ord, stay_ord NULLS FIRST) AS rn
    FROM pairs) WHERE rn = 1),
counts AS (SELECT subject_id, count(*) AS pair_count
           FROM (SELECT DISTINCT subject_id, wait FROM pairs) GROUP BY subject_id)
SELECT f.subject_id, coalesce(f.wait, (SELECT med FROM m)) AS tempo_antes_uti, c.pair_count
FROM firsts f JOIN counts c USING (subject_id)
"""

LAB_STATISTICS_SQL = """
SELECT subject_id, var_samp(valuenum) AS variancia_exames_lab,
  arg_max(valuenum, row_ord) FILTER (WHERE valuenum IS NOT NULL)
    - arg_min(valuenum, row_ord) FILTER (WHERE valuenum IS NOT NULL) AS dif_exames,
  count(itemid) AS num_exames_lab
FROM labevents GROUP BY subject_id
"""

LAB_STATISTICS_BY_ITEM_SQL = """
SELECT subject_id, itemid, var_samp(valuenum) AS variance,
  arg_max(valuenum, row_ord) FILTER (WHERE valuenum IS NOT NULL)
    - arg_min(valuenum, row_ord) FILTER (WHERE valuenum IS NOT NULL) AS dif,
  count(*) AS n_rows
FROM labevents WHERE itemid IS NOT NULL GROUP BY subject_id, itemid
"""

FIRST_VITALS_SQL = """
SELECT subject_id,
  arg_min(valuenum, row_ord) FILTER (WHERE itemid = 220045) AS heart_rate,
  arg_min(valuenum, row_ord) FILTER (WHERE itemid = 220210) AS respiratory_rate
FROM chartevents WHERE itemid IN (220045, 220210) AND valuenum IS NOT NULL
GROUP BY subject_id
"""

FIRST_LABS_SQL = """
SELECT subject_id,
  arg_min(valuenum, row_ord) FILTER (WHERE itemid = 50813) AS lactate,
  arg_min(valuenum, row_ord) FILTER (WHERE itemid = 50912) AS creatinine,
  arg_min(valuenum, row_ord) FILTER (WHERE itemid = 50885) AS bilirubin_total
FROM labevents WHERE itemid IN (50813, 50912, 50885) AND valuenum IS NOT NULL
GROUP BY subject_id
"""

FIRST_LABS_AS_SHIPPED_SQL = """
SELECT subject_id,
  arg_min(valuenum, row_ord) FILTER (WHERE itemid = 50813) AS lactate,
  arg_min(valuenum, row_ord) FILTER (WHERE itemid = 50885) AS creatinine,
  arg_min(valuenum, row_ord) FILTER (WHERE itemid = 50912) AS bilirubin_total
FROM labevents WHERE itemid IN (50813, 50912, 50885) AND valuenum IS NOT NULL
GROUP BY subject_id
"""

FIRST_VALUE_PER_PATIENT_ITEM_SQL = """
SELECT subject_id, itemid, arg_min(valuenum, row_ord) AS valuenum, min(row_ord) AS first_row_ord
FROM labevents WHERE itemid IS NOT NULL AND valuenum IS NOT NULL
GROUP BY subject_id, itemid
"""

# the five filled columns' medians: each patient's value repeated by its
# weight (its number of distinct admission-to-ICU waits, at least 1)
_FILLED = ["heart_rate", "respiratory_rate", "lactate", "creatinine", "bilirubin_total"]

FEATURE_FILL_MEDIANS_SQL = f"""
WITH tt AS ({TIME_TO_ICU_SQL}),
fv AS ({FIRST_VITALS_SQL}),
fl AS ({FIRST_LABS_SQL}),
base AS (
  SELECT p.subject_id, greatest(coalesce(tt.pair_count, 1), 1) AS w,
         fv.heart_rate, fv.respiratory_rate, fl.lactate, fl.creatinine, fl.bilirubin_total
  FROM patients p LEFT JOIN tt USING (subject_id) LEFT JOIN fv USING (subject_id)
  LEFT JOIN fl USING (subject_id)),
long AS ({" UNION ALL ".join(f"SELECT '{c}' AS feature, CAST({c} AS DOUBLE) AS value, w FROM base"
                             for c in _FILLED)}),
med AS (
  SELECT l.feature, median(l.value) AS median
  FROM long l, range(l.w) r WHERE l.value IS NOT NULL GROUP BY l.feature)
SELECT c.feature, m.median, c.non_null
FROM (SELECT feature, count(value) AS non_null FROM long GROUP BY feature) c
LEFT JOIN med m USING (feature)
"""

def _feature_table_sql(filled: bool) -> str:
    """The 25-column feature table, one row per patient row: with the five
    median fills, or without them and with each patient's pair weight."""
    if filled:
        last = ", ".join(
            f"coalesce(CAST({'fv' if c in ('heart_rate', 'respiratory_rate') else 'fl'}.{c}"
            f" AS DOUBLE), m.m_{c}) AS {c}" for c in _FILLED)
    else:
        last = ", ".join(
            f"CAST({'fv' if c in ('heart_rate', 'respiratory_rate') else 'fl'}.{c} AS DOUBLE)"
            f" AS {c}" for c in _FILLED)
        last += ", CAST(greatest(coalesce(tt.pair_count, 1), 1) AS BIGINT) AS pair_weight"
    return TYPED_TABLES_CTE + f""",
u AS ({UTILIZATION_FEATURES_SQL}),
tt AS ({TIME_TO_ICU_SQL}),
ls AS ({LAB_STATISTICS_SQL}),
fv AS ({FIRST_VITALS_SQL}),
fl AS ({FIRST_LABS_SQL}),
tf AS ({TREATMENT_FLAGS_SQL}),
fm AS ({FEATURE_FILL_MEDIANS_SQL}),
wm AS (
  SELECT median(wait) AS med FROM (
    SELECT DISTINCT a.subject_id, {days_sql('a.admittime', 's.intime')} AS wait
    FROM adm a LEFT JOIN stays s ON a.subject_id = s.subject_id AND a.hadm_id = s.hadm_id)
  WHERE wait IS NOT NULL),
m AS (SELECT {", ".join(f"max(median) FILTER (WHERE feature = '{c}') AS m_{c}" for c in _FILLED)}
      FROM fm)
SELECT p.subject_id,
  CAST(CASE p.gender WHEN 'M' THEN 1 WHEN 'F' THEN 0 END AS INTEGER) AS gender,
  p.anchor_age,
  CAST(l.morte_na_uti + l.morte_hospitalar + l.morte_1ano > 0 AS INTEGER) AS target,
  u.num_admissoes_uti, u.total_icu_los, u.num_diagnosticos,
  coalesce(tt.tempo_antes_uti, (SELECT med FROM wm)) AS tempo_antes_uti,
  ls.variancia_exames_lab, ls.dif_exames, u.num_procedimentos,
  tf.ventilacao, tf.vasopressor, tf.TSR, u.duracao_internacao, u.num_admissoes_hospital,
  ls.num_exames_lab,
  CAST(u.num_diagnosticos AS DOUBLE) / (u.num_admissoes_hospital + 1)
    AS razao_diagnosticos_admissoes,
  CASE WHEN u.duracao_internacao + 1 <> 0 THEN u.total_icu_los / (u.duracao_internacao + 1) END
    AS razao_uti_hosp,
  CASE WHEN ls.dif_exames > -1 THEN ln(1 + ls.dif_exames) END AS log_dif_exames,
  {last}
FROM patients p
LEFT JOIN labels l ON l.subject_id = p.subject_id
LEFT JOIN u ON u.subject_id = p.subject_id
LEFT JOIN tt ON tt.subject_id = p.subject_id
LEFT JOIN ls ON ls.subject_id = p.subject_id
LEFT JOIN tf ON tf.subject_id = p.subject_id
LEFT JOIN fv ON fv.subject_id = p.subject_id
LEFT JOIN fl ON fl.subject_id = p.subject_id
CROSS JOIN m
"""


FEATURE_TABLE_SQL = _feature_table_sql(True)

FEATURE_TABLE_UNFILLED_SQL = _feature_table_sql(False)
