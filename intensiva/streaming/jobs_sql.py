"""Reference SQL (DuckDB) for the streaming jobs, over the raw tables.

A drained stream must equal these whole-table queries, whatever the batch
boundaries; the per-patient and per-hour streams share the SQL of their
batch jobs.
"""

from intensiva.operators.cohorts_sql import ICU_DEATHS_SQL
from intensiva.operators.features_sql import FIRST_LABS_SQL, FIRST_VITALS_SQL, LAB_STATISTICS_SQL
from intensiva.operators.quality_sql import FEED_LATENESS_BY_HOUR_SQL

STREAM_LAB_STATISTICS_SQL = LAB_STATISTICS_SQL

STREAM_FIRST_LABS_SQL = FIRST_LABS_SQL

STREAM_FIRST_VITALS_SQL = FIRST_VITALS_SQL

STREAM_FEED_LATENESS_BY_HOUR_SQL = FEED_LATENESS_BY_HOUR_SQL

STREAM_ICU_DEATHS_SQL = ICU_DEATHS_SQL

# the first delivery (smallest feed position) of every lab result id
STREAM_INGEST_LABEVENTS_SQL = """
SELECT labevent_id, subject_id, hadm_id, itemid, charttime, storetime, value, valuenum,
  valueuom, flag, comments, row_ord
FROM (SELECT *, row_number() OVER (PARTITION BY labevent_id ORDER BY row_ord) AS rn
      FROM labevents)
WHERE rn = 1
"""

# every bedside reading that is not a replay: the first delivery of each
# distinct row, all columns but the feed position compared, NULL equal to NULL
STREAM_INGEST_CHARTEVENTS_SQL = """
SELECT subject_id, hadm_id, stay_id, charttime, storetime, itemid, value, valuenum,
  valueuom, warning, row_ord
FROM (SELECT *, row_number() OVER (
        PARTITION BY subject_id, hadm_id, stay_id, charttime, storetime, itemid, value,
                     valuenum, valueuom, warning
        ORDER BY row_ord) AS rn
      FROM chartevents)
WHERE rn = 1
"""
