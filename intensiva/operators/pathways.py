"""What leads into the ICU, through its units, and back to the hospital.

All functions take typed tables (see :mod:`intensiva.sources.catalog`).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from intensiva.functions.timeparse import fractional_days, fractional_hours
from intensiva.operators.cohorts import SID

DEATH, SURVIVAL = "death", "survival"


def last_labs_before_icu(icustays: DataFrame, labevents: DataFrame) -> DataFrame:
    """The newest result of each lab test before each ICU entry, and its age in hours.

    A result counts for the patient's next entry first. One result per patient,
    test and entry is left after that, which a task sums up for its own rows
    before the shuffle; later entries then look back over these few.
    """
    stays = icustays.where(F.col("intime").isNotNull()).select("stay_id", SID, "intime").distinct()
    entries = stays.groupBy(SID).agg(F.sort_array(F.collect_set("intime")).alias("entries"))
    next_entry = F.get(F.filter("entries", lambda entry: entry > F.col("charttime")), 0)
    newest = F.max(F.struct("charttime", "labevent_id", (-F.col("row_ord")).alias("earlier"), "valuenum"))
    results = (labevents.where(F.col("valuenum").isNotNull() & ~F.isnan("valuenum"))
               .select(SID, "itemid", "charttime", "labevent_id", "row_ord", "valuenum").join(entries, SID)
               .where(F.col("charttime") < F.element_at("entries", -1))
               .groupBy(SID, "itemid", next_entry.alias("entry")).agg(newest.alias("newest")))
    return (stays.join(results, SID).where(F.col("entry") <= F.col("intime"))
            .groupBy("stay_id", "itemid", SID, "intime").agg(F.max("newest").alias("newest"))
            .select("stay_id", "itemid", SID, "newest.valuenum", "newest.charttime",
                    fractional_hours("newest.charttime", "intime").alias("hours_before")))


def hospital_readmissions(admissions: DataFrame, icustays: DataFrame) -> DataFrame:
    """For each discharge alive, the patient's next admission and whether it led to the ICU.

    Admissions and discharges of a patient are read once, backwards in time;
    the admission seen last is the next one.
    """
    stays = admissions.groupBy(SID, "hadm_id").agg(
        F.min("admittime").alias("admittime"), F.max("dischtime").alias("dischtime"),
        F.max("hospital_expire_flag").alias("died"))
    start = F.struct(F.col("admittime").alias("time"), "hadm_id")
    events = stays.where("admittime IS NOT NULL").select(SID, "admittime", "hadm_id", F.lit(0).alias("discharge")).unionByName(
        stays.where("dischtime IS NOT NULL AND died = 0").select(
            SID, F.col("dischtime").alias("admittime"), "hadm_id", F.lit(1).alias("discharge")))
    back = (Window.partitionBy(SID).orderBy(F.desc("admittime"), "discharge", F.desc("hadm_id"))
            .rowsBetween(Window.unboundedPreceding, -1))
    opened = F.when(F.col("discharge") == 0, start)
    # An admission with a discharge before its start must not follow itself, so each knows the one after it.
    seen = events.withColumn("after", F.last(opened, ignorenulls=True).over(back))
    both = F.when(F.col("discharge") == 0, F.struct(start.alias("next"), F.col("after").alias("second")))
    found = (seen.withColumn("seen", F.last(both, ignorenulls=True).over(back)).where("discharge = 1")
             .withColumn("next", F.when(F.col("seen.next.hadm_id") == F.col("hadm_id"), F.col("seen.second"))
                         .otherwise(F.col("seen.next"))))
    icu = icustays.select(SID, F.col("hadm_id").alias("next_hadm_id")).distinct().withColumn("icu", F.lit(1))
    days = fractional_days("dischtime", "returned")
    return (found.select(SID, "hadm_id", F.col("next.hadm_id").alias("next_hadm_id"),
                         F.col("admittime").alias("dischtime"), F.col("next.time").alias("returned"))
            .join(icu, [SID, "next_hadm_id"], "left")
            .select(SID, "hadm_id", "next_hadm_id", days.alias("days_to_return"),
                    F.coalesce((days <= 30).cast("int"), F.lit(0)).alias("readmitted_30d"),
                    F.coalesce("icu", F.lit(0)).alias("next_has_icu")))


def unit_transitions(admissions: DataFrame, icustays: DataFrame) -> DataFrame:
    """How often each care unit is followed by another, by death or by survival: careunit, next, stays, days.

    ``days`` sums the lengths of these stays. Stays of one admission follow each
    other by entry time.
    """
    ends = admissions.groupBy(SID, "hadm_id").agg(F.max("hospital_expire_flag").alias("died"))
    stays = (icustays.where("outtime > intime").select(SID, "hadm_id", "stay_id", "intime", "outtime", "first_careunit")
             .dropDuplicates(["stay_id"]).join(ends, [SID, "hadm_id"]))
    after: Column = F.lead("first_careunit").over(Window.partitionBy(SID, "hadm_id").orderBy("intime", "stay_id"))
    end = F.when(F.col("died") == 1, DEATH).otherwise(SURVIVAL)
    return (stays.select(F.col("first_careunit").alias("careunit"), after.alias("unit"), end.alias("end"),
                         fractional_days("intime", "outtime").alias("days"))
            .select("careunit", F.col("unit").isNull().alias("last"), F.coalesce("unit", "end").alias("next"), "days")
            .groupBy("careunit", "last", "next").agg(F.count(F.lit(1)).alias("stays"), F.sum("days").alias("days")))


def care_unit_paths(transitions: DataFrame) -> DataFrame:
    """Expected remaining ICU days and risk of death in hospital from each care unit.

    The units are the states of an absorbing Markov chain whose equations are
    solved on the driver; a hospital has a few dozen of them.
    """
    rows = transitions.collect()
    units = sorted({row.careunit for row in rows})
    place = {unit: at for at, unit in enumerate(units)}
    moves, stays, days, deaths = np.zeros((len(units), len(units))), *np.zeros((3, len(units)))
    for row in rows:
        at = place[row.careunit]
        stays[at] += row.stays
        days[at] += row.days
        if not row["last"]:
            moves[at, place[row["next"]]] += row.stays
        elif row["next"] == DEATH:
            deaths[at] += row.stays
    solved = np.linalg.solve(np.eye(len(units)) - moves / np.maximum(stays, 1)[:, None],
                             np.stack([days, deaths], 1) / np.maximum(stays, 1)[:, None])
    return transitions.sparkSession.createDataFrame(
        [(unit, int(stays[at]), float(solved[at, 0]), float(solved[at, 1])) for unit, at in place.items()],
        "careunit string, stays long, expected_icu_days double, death_risk double")
