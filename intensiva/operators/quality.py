"""Data-quality reports over the clinical feed.

* ingest counts: rows read and time texts that failed to parse, per table;
* quarantine: every unparsable time text with the row it came from;
* referential integrity: child ids without a parent row;
* replays and late rows of the ordered feeds;
* contradictory death records and stays outside their admission;
* lateness of bedside readings per storage hour.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from intensiva.functions.timeparse import fractional_hours, hour_start, parse_time_text
from intensiva.sources.catalog import ClinicalTables
from intensiva.sources.schemas import ROW_KEYS, TABLE_NAMES, TIME_TEXT_COLUMNS

SID = "subject_id"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def ingest_report(tables: ClinicalTables) -> DataFrame:
    """Rows read and time texts that became NULL, one row per table."""
    frames = []
    for name in TABLE_NAMES:
        raw = tables.raw(name)
        times = TIME_TEXT_COLUMNS.get(name, {})
        bad = [F.count_if(F.col(c).isNotNull() & parse_time_text(c, form).isNull())
               for c, form in times.items()]
        bad_total = reduce(lambda a, b: a + b, bad) if bad else F.lit(0)
        frames.append(raw.agg(F.count(F.lit(1)).alias("rows_read"),
                              bad_total.cast("long").alias("bad_times"))
                      .select(F.lit(name).alias("table_name"), "rows_read", "bad_times"))
    return _union(frames)


def quarantine_bad_times(tables: ClinicalTables) -> DataFrame:
    """One row per non-null time text that does not parse, with its source row key."""
    frames = []
    for name, times in TIME_TEXT_COLUMNS.items():
        raw = tables.raw(name)
        key = ROW_KEYS[name]
        for c, form in times.items():
            frames.append(
                raw.where(F.col(c).isNotNull() & parse_time_text(c, form).isNull())
                .select(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                        F.col(key).cast("long").alias("row_key"), F.col(c).alias("raw_text")))
    return _union(frames)


# Child columns checked against their parent key: (child table, column, parent table, column).
INTEGRITY_CHECKS = [
    ("admissions", "subject_id", "patients", "subject_id"),
    ("icustays", "subject_id", "patients", "subject_id"),
    ("diagnoses_icd", "subject_id", "patients", "subject_id"),
    ("prescriptions", "subject_id", "patients", "subject_id"),
    ("procedureevents", "subject_id", "patients", "subject_id"),
    ("labevents", "subject_id", "patients", "subject_id"),
    ("chartevents", "subject_id", "patients", "subject_id"),
    ("icustays", "hadm_id", "admissions", "hadm_id"),
    ("diagnoses_icd", "hadm_id", "admissions", "hadm_id"),
    ("prescriptions", "hadm_id", "admissions", "hadm_id"),
    ("procedureevents", "hadm_id", "admissions", "hadm_id"),
    ("labevents", "hadm_id", "admissions", "hadm_id"),
    ("chartevents", "hadm_id", "admissions", "hadm_id"),
    ("procedureevents", "stay_id", "icustays", "stay_id"),
    ("chartevents", "stay_id", "icustays", "stay_id"),
]


def _orphan_counts(child: DataFrame, parent: DataFrame, keys: list[str]) -> DataFrame:
    # child values are counted per distinct value first (map-side), so the
    # join moves distinct values, not every event row
    values = (child.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
              .groupBy(*keys).agg(F.count(F.lit(1)).alias("cnt")))
    parents = parent.select(*keys).distinct().withColumn("_found", F.lit(1))
    joined = values.join(parents, keys, "left")
    orphan = F.col("_found").isNull()
    return joined.agg(
        F.coalesce(F.sum("cnt"), F.lit(0)).cast("long").alias("rows_checked"),
        F.coalesce(F.sum(F.when(orphan, F.col("cnt"))), F.lit(0)).cast("long")
        .alias("orphan_rows"),
        F.count_if(orphan).cast("long").alias("orphan_values"))


def referential_integrity(tables: ClinicalTables) -> DataFrame:
    """Non-null child ids whose parent row is missing, one row per check."""
    frames = []
    for child, col, parent, pcol in INTEGRITY_CHECKS:
        counts = _orphan_counts(tables.raw(child).select(col),
                                tables.raw(parent).select(F.col(pcol).alias(col)), [col])
        frames.append(counts.select(F.lit(f"{child}.{col}").alias("child"),
                                    F.lit(f"{parent}.{pcol}").alias("parent"), "*"))
    pair = _orphan_counts(tables.raw("diagnoses_icd").select("icd_code", "icd_version"),
                          tables.raw("d_icd_diagnoses").select("icd_code", "icd_version"),
                          ["icd_code", "icd_version"])
    frames.append(pair.select(F.lit("diagnoses_icd.icd_code").alias("child"),
                              F.lit("d_icd_diagnoses.icd_code").alias("parent"), "*"))
    return _union(frames)


def running_max_before(df: DataFrame, order: str, value: str,
                       rows_per_range: int = 2_000_000) -> DataFrame:
    """Add ``prior_max``: the largest ``value`` among rows with a smaller ``order``.

    A running maximum over the whole feed would put every row in one window
    task. Instead the feed is cut into ranges of the order column; each range
    takes the maxima of the ranges before it (a short list reduced on the
    cluster and broadcast) and finishes with a window inside the range.
    Feed positions are dense, so equal-width ranges hold similar row counts.
    """
    bounds = df.agg(F.min(order).alias("o_lo"), F.max(order).alias("o_hi"),
                    F.count(F.lit(1)).alias("o_n"))
    parts = F.greatest(F.ceil(F.col("o_n") / F.lit(rows_per_range)), F.lit(1))
    width = F.greatest(F.ceil((F.col("o_hi") - F.col("o_lo") + 1) / parts), F.lit(1))
    # bounds is one row: a bounded broadcast
    ranged = df.crossJoin(F.broadcast(bounds.select("o_lo", width.alias("o_w")))).withColumn(
        "_range", F.floor((F.col(order) - F.col("o_lo")) / F.col("o_w")).cast("long"))
    range_max = ranged.groupBy("_range").agg(F.max(value).alias("_rmax"))
    # one row per range: at most (rows / rows_per_range) rows
    carried = range_max.withColumn(
        "_carry", F.max("_rmax").over(Window.orderBy("_range")
                                      .rowsBetween(Window.unboundedPreceding, -1)))
    within = Window.partitionBy("_range").orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1)
    return (ranged.join(F.broadcast(carried.select("_range", "_carry")), "_range")
            .withColumn("prior_max", F.greatest(F.col("_carry"), F.max(value).over(within)))
            .drop("_range", "_carry", "o_lo", "o_w"))


# Ordered feeds and the event time that defines their time order.
FEED_EVENT_TIMES = {"admissions": "admittime", "icustays": "intime",
                    "labevents": "storetime", "chartevents": "storetime"}


def feed_replay_counts(tables: ClinicalTables) -> DataFrame:
    """Rows, replays and late rows of each ordered feed."""
    frames = []
    for name, time_col in FEED_EVENT_TIMES.items():
        raw = tables.raw(name)
        others = [c for c in raw.columns if c != "row_ord"]
        # two hashes of 64 bits stand for the whole row, so only they are shuffled;
        # hashing skips nulls, so it also takes in which columns are null
        content = [F.col(c) for c in others] + [F.col(c).isNull() for c in others]
        counts = (raw.groupBy(F.xxhash64(*content), F.xxhash64(F.lit(1), *content))
                  .agg(F.count(F.lit(1)).alias("c"))
                  .agg(F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("rows_read"),
                       F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).cast("long").alias("replays")))
        events = tables.typed(name).select("row_ord", F.col(time_col).alias("t"))
        late = (running_max_before(events, "row_ord", "t")
                .agg(F.count_if(F.col("t") < F.col("prior_max")).cast("long").alias("late_rows")))
        frames.append(counts.crossJoin(late).select(  # one row each
            F.lit(name).alias("table_name"), "rows_read", "replays", "late_rows"))
    return _union(frames)


def death_record_conflicts(admissions: DataFrame, icustays: DataFrame) -> DataFrame:
    """Admissions whose death flag and death time disagree, and stays outside
    their admission; one row per (table, row_ord, issue)."""
    adm_issue = (F.when((F.col("hospital_expire_flag") == 1) & F.col("deathtime").isNull(),
                        F.lit("flag_without_deathtime"))
                 .when((F.col("hospital_expire_flag") == 0) & F.col("deathtime").isNotNull(),
                       F.lit("deathtime_without_flag")))
    adm_rows = (admissions.select(F.lit("admissions").alias("table_name"), "row_ord",
                                  adm_issue.alias("issue"), SID, "hadm_id")
                .where(F.col("issue").isNotNull()))
    pairs = icustays.select(SID, "hadm_id", "row_ord", "intime", "outtime").join(
        admissions.select(SID, "hadm_id", "admittime", "dischtime"), [SID, "hadm_id"])
    stay_issues = pairs.select(
        SID, "hadm_id", "row_ord",
        F.explode(F.array(
            F.when(F.col("intime") < F.col("admittime"), F.lit("stay_before_admission")),
            F.when(F.col("outtime") > F.col("dischtime"), F.lit("stay_after_discharge"))))
        .alias("issue"))
    stay_rows = (stay_issues.where(F.col("issue").isNotNull())
                 .select(F.lit("icustays").alias("table_name"), "row_ord", "issue", SID, "hadm_id")
                 .distinct())
    return adm_rows.unionByName(stay_rows)


def feed_lateness_by_hour(chartevents: DataFrame) -> DataFrame:
    """Readings stored per hour and those stored over an hour after charting."""
    rows = chartevents.where(F.col("storetime").isNotNull())
    delay = fractional_hours("charttime", "storetime")
    return (rows.groupBy(hour_start("storetime").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("rows_stored"),
        F.count_if(delay > 1.0).alias("late_rows"),
        F.max(delay).alias("max_delay_hours")))
