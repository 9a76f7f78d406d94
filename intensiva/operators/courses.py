"""The course of patients over time: events, first days, ventilation, survival.

All functions take typed tables (see :mod:`intensiva.sources.catalog`).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from intensiva.functions.timeparse import elapsed_micros
from intensiva.operators.cohorts import SID
from intensiva.operators.features import LAB_ITEMS, VITAL_ITEMS

# Days that a patient is followed after the last known contact.
FOLLOW_UP_DAYS = 365
# About how many events of a timeline one task sorts.
RANGE_EVENTS = 250_000


def _number(value: str) -> Column:
    return F.when(~F.isnan(value), F.col(value))


def first_day_features(icustays: DataFrame, labevents: DataFrame, chartevents: DataFrame) -> DataFrame:
    """Extreme vital signs and lab results of the 24 hours after each ICU entry.

    Measurements belong to a stay by patient and time alone. They meet the
    stays on patient and calendar day, so the rows of one patient spread over
    as many tasks as there are days.
    """
    stays = icustays.where(F.col("intime").isNotNull()).select("stay_id", SID, "hadm_id", "intime")
    end = F.col("intime") + F.expr("INTERVAL 24 HOURS")
    days = stays.select("stay_id", SID, "intime", end.alias("end"), F.explode(
        F.array(F.to_date("intime"), F.date_add(F.to_date("intime"), 1))).alias("day"))
    values = reduce(DataFrame.unionByName, [
        events.where(F.col("itemid").isin(*items) & _number("valuenum").isNotNull())
        .select(SID, "charttime", "itemid", "valuenum", F.to_date("charttime").alias("day"))
        for events, items in ((chartevents, VITAL_ITEMS), (labevents, LAB_ITEMS))])

    def of(item: int) -> Column:
        return F.when(F.col("itemid") == item, F.col("valuenum"))

    extremes = [how(of(item)).alias(f"{name}_{end}") for item, name in VITAL_ITEMS.items()
                for how, end in ((F.min, "min"), (F.max, "max"))]
    extremes += [F.max(of(item)).alias(f"{name}_max") for item, name in LAB_ITEMS.items()]
    found = (values.join(days, [SID, "day"])
             .where((F.col("charttime") >= F.col("intime")) & (F.col("charttime") < F.col("end")))
             .groupBy("stay_id").agg(*extremes))
    return stays.drop("intime").join(found, "stay_id", "left")


def ventilation_hours_per_stay(procedureevents: DataFrame) -> DataFrame:
    """Hours that each ICU stay was ventilated, and in how many unbroken stretches.

    Time that several records cover counts once; a record that begins when
    another ends continues its stretch.
    """
    spans = (procedureevents
             .where(F.col("stay_id").isNotNull() & F.lower("ordercategoryname").contains("ventilation")
                    & (F.col("endtime") > F.col("starttime")))
             .groupBy("stay_id", "starttime").agg(F.max("endtime").alias("endtime")))
    earlier = (Window.partitionBy("stay_id").orderBy("starttime")
               .rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("covered_to", F.max("endtime").over(earlier))
    added = F.greatest(elapsed_micros(F.greatest("starttime", "covered_to"), "endtime"), F.lit(0))
    begins = F.col("covered_to").isNull() | (F.col("starttime") > F.col("covered_to"))
    return spans.groupBy("stay_id").agg(
        (F.sum(added) / F.lit(3_600_000_000.0)).alias("ventilation_hours"),
        F.count_if(begins).alias("episodes"), F.min("starttime").alias("first_start"))


def icu_survival_curve(patients: DataFrame, admissions: DataFrame, icustays: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of the share of ICU patients alive by days since ICU entry.

    A patient is followed until a year after the last known entry, exit or
    discharge. Deaths after that day are not seen; patients recorded as dead
    before their first ICU entry are left out.
    """
    stays = icustays.groupBy(SID).agg(F.to_date(F.min("intime")).alias("entry"),
                                      F.to_date(F.greatest(F.max("intime"), F.max("outtime"))).alias("stay_end"))
    discharges = admissions.groupBy(SID).agg(F.to_date(F.max("dischtime")).alias("discharge"))
    end = F.date_add(F.greatest("stay_end", "discharge"), FOLLOW_UP_DAYS)
    death = F.to_date("dod")
    seen = (patients.select(SID, "dod").join(stays.where(F.col("entry").isNotNull()), SID)
            .join(discharges, SID, "left")
            .select("entry", death.alias("death"), F.coalesce(death <= end, F.lit(False)).alias("dies"), end.alias("end"))
            .where(F.col("death").isNull() | (F.col("death") >= F.col("entry"))))
    last = F.datediff(F.when(F.col("dies"), F.col("death")).otherwise(F.col("end")), "entry")
    by_day = seen.groupBy(last.alias("day")).agg(F.count_if("dies").alias("deaths"), F.count(F.lit(1)).alias("leaving"))
    # one row per day of follow-up from here on, however many patients there are
    at_risk = F.sum("leaving").over(Window.orderBy(F.desc("day")))
    with_risk = by_day.withColumn("at_risk", at_risk).where(F.col("deaths") > 0)
    survival = F.product(1 - F.col("deaths") / F.col("at_risk")).over(Window.orderBy("day"))
    return with_risk.select("day", "at_risk", "deaths", survival.alias("survival"))


def patient_event_timeline(patients: DataFrame, admissions: DataFrame, icustays: DataFrame,
                           prescriptions: DataFrame, procedureevents: DataFrame,
                           labevents: DataFrame, chartevents: DataFrame) -> DataFrame:
    """Every timed event of every patient once, sorted by patient and time.

    The rows are cut into ranges of patient and time, so a patient with very
    many events fills several partitions; equal rows always share a partition
    and are dropped there without another shuffle. There are as many ranges as
    the tables' rows need, so a task sorts no more of them in a larger hospital.
    """
    nothing = F.lit(None)

    def events(table: DataFrame, kind: str, time: str, code: Column | str, value: Column = nothing,
               text: Column = nothing) -> DataFrame:
        code = F.col(code) if isinstance(code, str) else code
        return table.where(F.col(time).isNotNull()).select(
            SID, F.col(time).alias("event_time"), F.lit(kind).alias("event_type"), code.cast("string").alias("code"),
            value.cast("double").alias("value"), text.cast("string").alias("value_text"))

    parts = [
        events(admissions, "admission", "admittime", "admission_type"),
        events(admissions, "discharge", "dischtime", "discharge_location"),
        events(admissions, "hospital_death", "deathtime", nothing),
        events(icustays, "icu_in", "intime", "first_careunit"),
        events(icustays, "icu_out", "outtime", "last_careunit"),
        events(patients, "death", "dod", nothing),
        events(prescriptions, "drug", "starttime", "drug"),
        events(procedureevents, "procedure", "starttime", "ordercategoryname", _number("value")),
        events(labevents, "lab", "charttime", "itemid", _number("valuenum"), F.col("value")),
        events(chartevents, "reading", "charttime", "itemid", _number("valuenum"), F.col("value")),
    ]
    tables = [patients, *[admissions] * 3, *[icustays] * 2, prescriptions, procedureevents, labevents, chartevents]
    most = reduce(DataFrame.union, [table.select(F.lit(1)) for table in tables]).count()
    ranges = -(-most // RANGE_EVENTS) or 1
    return (reduce(DataFrame.unionByName, parts).repartitionByRange(ranges, SID, "event_time").distinct()
            .sortWithinPartitions(SID, "event_time", "event_type", "code"))
