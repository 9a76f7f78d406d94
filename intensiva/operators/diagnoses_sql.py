"""Reference SQL (DuckDB) for the diagnosis category jobs, over the raw tables."""

from intensiva.sources.typed_sql import TYPED_TABLES_CTE

# The ordered keyword rules as one CASE over the lower-cased title.
_CATEGORY_CASE = """CASE
  WHEN contains(lower(long_title), 'tobacco') OR contains(lower(long_title), 'smoking') THEN 'Tabagismo'
  WHEN contains(lower(long_title), 'lipid') OR contains(lower(long_title), 'hyperlipidemia') THEN 'Hiperlipidemia'
  WHEN contains(lower(long_title), 'hypertension') THEN 'Hipertensão'
  WHEN contains(lower(long_title), 'diabetes') THEN 'Diabetes'
  WHEN contains(lower(long_title), 'anemia') THEN 'Anemia'
  WHEN contains(lower(long_title), 'atrial fibrillation') THEN 'Fibrilação Atrial'
  WHEN contains(lower(long_title), 'coronary atherosclerosis') THEN 'Aterosclerose Coronária'
  ELSE 'Outros' END"""

DIAGNOSIS_TITLE_CATEGORIES_SQL = f"""
SELECT icd_code, icd_version, coalesce({_CATEGORY_CASE}, 'Outros') AS category FROM d_icd_diagnoses
"""

_PATIENT_CATEGORIES = TYPED_TABLES_CTE + f"""
, cats AS (SELECT DISTINCT icd_code, coalesce({_CATEGORY_CASE}, 'Outros') AS category
           FROM d_icd_diagnoses),
pc AS (
  SELECT DISTINCT d.subject_id, coalesce(c.category, 'Outros') AS category
  FROM diagnoses_icd d LEFT JOIN cats c ON d.icd_code = c.icd_code
  WHERE d.subject_id IN (SELECT subject_id FROM cohort))
"""

DIAGNOSIS_CATEGORIES_SQL = _PATIENT_CATEGORIES + """
SELECT category, count(*) AS patients FROM pc GROUP BY category
"""

DIAGNOSIS_CATEGORY_MORTALITY_SQL = _PATIENT_CATEGORIES + """
SELECT category, count(*) AS patients,
  count(*) FILTER (WHERE subject_id IN (SELECT subject_id FROM icu_dead)) AS deaths,
  100.0 * count(*) FILTER (WHERE subject_id IN (SELECT subject_id FROM icu_dead)) / count(*)
    AS mortality_pct
FROM pc GROUP BY category
"""
