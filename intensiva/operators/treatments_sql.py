"""Reference SQL (DuckDB) for the treatment jobs, over the raw tables."""

from intensiva.sources.typed_sql import TYPED_TABLES_CTE

_VASO = "regexp_matches(drug, '(?i)dopamine|epinephrine|norepinephrine|phenylephrine|vasopressin')"
_VENT = "regexp_matches(ordercategoryname, '(?i)ventilation')"
_RRT = "ordercategoryname IN ('Dialysis', 'CRRT Filter Change')"

TREATMENT_FLAGS_SQL = f"""
SELECT p.subject_id,
  CAST(p.subject_id IN (SELECT subject_id FROM procedureevents WHERE {_VENT}) AS INTEGER) AS ventilacao,
  CAST(p.subject_id IN (SELECT subject_id FROM prescriptions WHERE {_VASO}) AS INTEGER) AS vasopressor,
  CAST(p.subject_id IN (SELECT subject_id FROM procedureevents WHERE {_RRT}) AS INTEGER) AS TSR
FROM patients p
"""


def _comparison(members: str, yes: str, no: str, empty: str = "NULL") -> str:
    return TYPED_TABLES_CTE + f"""
, members AS ({members}),
g AS (
  SELECT CASE WHEN exposed = 1 THEN '{yes}' ELSE '{no}' END AS grp,
         CAST(subject_id IN (SELECT subject_id FROM icu_dead) AS INTEGER) AS dead
  FROM members),
groups AS (SELECT '{yes}' AS grp UNION ALL SELECT '{no}')
SELECT groups.grp AS "group", count(g.grp) AS patients, coalesce(sum(g.dead), 0) AS deaths,
  coalesce(100.0 * sum(g.dead) / nullif(count(g.grp), 0), {empty}) AS mortality_pct
FROM groups LEFT JOIN g ON g.grp = groups.grp GROUP BY groups.grp
"""


VASOPRESSOR_MORTALITY_SQL = _comparison(
    f"""SELECT DISTINCT subject_id, 1 AS exposed FROM prescriptions WHERE {_VASO}
    UNION ALL
    SELECT subject_id, 0 FROM cohort
    WHERE subject_id NOT IN (SELECT subject_id FROM prescriptions WHERE {_VASO})""",
    "Com Vasopressores", "Sem Vasopressores")

VENTILATION_MORTALITY_SQL = _comparison(
    f"""SELECT subject_id, CAST(subject_id IN (
        SELECT subject_id FROM procedureevents WHERE {_VENT}) AS INTEGER) AS exposed
    FROM cohort""",
    "Com Ventilação Mecânica", "Sem Ventilação Mecânica")

RRT_MORTALITY_SQL = _comparison(
    f"""SELECT subject_id, CAST(subject_id IN (
        SELECT subject_id FROM procedureevents WHERE {_RRT}) AS INTEGER) AS exposed
    FROM (SELECT DISTINCT subject_id FROM adm)""",
    "Com TSR", "Sem TSR", empty="0.0")

TREATMENT_TARGET_RATES_SQL = TYPED_TABLES_CTE + f""",
flags AS ({TREATMENT_FLAGS_SQL}),
joined AS (
  SELECT f.*, CAST(l.morte_na_uti + l.morte_hospitalar + l.morte_1ano > 0 AS INTEGER) AS target
  FROM flags f JOIN labels l USING (subject_id)),
cells AS (
  SELECT t.treatment, v.flag FROM (VALUES ('ventilacao'), ('vasopressor'), ('TSR')) t(treatment)
  CROSS JOIN (VALUES (0), (1)) v(flag))
SELECT c.treatment, CAST(c.flag AS INTEGER) AS flag,
  count(j.subject_id) AS patients, coalesce(sum(j.target), 0) AS deaths,
  coalesce(100.0 * sum(j.target) / nullif(count(j.subject_id), 0), 0.0) AS target_pct
FROM cells c LEFT JOIN joined j ON c.flag = CASE c.treatment
    WHEN 'ventilacao' THEN j.ventilacao WHEN 'vasopressor' THEN j.vasopressor ELSE j.TSR END
GROUP BY c.treatment, c.flag
"""
