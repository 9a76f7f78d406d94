"""Per-patient features and the 25-column mortality feature table.

Every feature is an aggregate keyed by ``subject_id``; all of them are
partially aggregated before the shuffle, so a patient holding a large share
of the lab or chart feed costs one pre-aggregated row per task, not one
hot task. "First" and "last" follow the feed position ``row_ord``, not
clinical time. Aggregates join on ``subject_id`` after they are reduced to
one row per patient, and they share the same hash partitioning, so the
joins add no further exchange of the large event tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intensiva.functions.quantiles import exact_median
from intensiva.functions.timeparse import fractional_days
from intensiva.operators.cohorts import (
    SID, hospital_los_per_admission, icu_los_per_stay, outcome_labels)
from intensiva.operators.treatments import treatment_flags
from intensiva.session import work_root

# Bedside items read as first vitals: item id -> feature column.
VITAL_ITEMS = {220045: "heart_rate", 220210: "respiratory_rate"}
# Lab items read as first labs, named by test id: item id -> feature column.
LAB_ITEMS = {50813: "lactate", 50912: "creatinine", 50885: "bilirubin_total"}
# The lab naming of the shipped feature file, where creatinine and bilirubin
# hold each other's test: item id -> feature column.
LAB_ITEMS_AS_SHIPPED = {50813: "lactate", 50885: "creatinine", 50912: "bilirubin_total"}

# Feature table columns, in table order.
FEATURE_TABLE_COLUMNS = [
    ("subject_id", "bigint"), ("gender", "int"), ("anchor_age", "bigint"), ("target", "int"),
    ("num_admissoes_uti", "bigint"), ("total_icu_los", "double"),
    ("num_diagnosticos", "bigint"), ("tempo_antes_uti", "double"),
    ("variancia_exames_lab", "double"), ("dif_exames", "double"),
    ("num_procedimentos", "bigint"), ("ventilacao", "int"), ("vasopressor", "int"),
    ("TSR", "int"), ("duracao_internacao", "double"), ("num_admissoes_hospital", "bigint"),
    ("num_exames_lab", "bigint"), ("razao_diagnosticos_admissoes", "double"),
    ("razao_uti_hosp", "double"), ("log_dif_exames", "double"), ("heart_rate", "double"),
    ("respiratory_rate", "double"), ("lactate", "double"), ("creatinine", "double"),
    ("bilirubin_total", "double"),
]
# Columns filled with their (pair-weighted) median where missing.
FILLED_COLUMNS = ["heart_rate", "respiratory_rate", "lactate", "creatinine", "bilirubin_total"]
# Model inputs: every column but the key and the label.
MODEL_FEATURES = [c for c, _ in FEATURE_TABLE_COLUMNS if c not in ("subject_id", "target")]


def utilization_features(icustays: DataFrame, admissions: DataFrame,
                         diagnoses_icd: DataFrame, procedureevents: DataFrame) -> DataFrame:
    """Stay, admission, diagnosis-code and procedure-category counts, total ICU
    days and the longest admission, per patient found in any of the tables.

    Replayed rows repeat a stay id or an admission id, so sums are taken over
    distinct stays and counts are distinct counts.
    """
    stays = (icu_los_per_stay(icustays).groupBy(SID, "stay_id").agg(F.max("icu_los").alias("los"))
             .groupBy(SID).agg(F.count(F.lit(1)).alias("num_admissoes_uti"),
                               F.coalesce(F.sum("los"), F.lit(0.0)).alias("total_icu_los")))
    adm = hospital_los_per_admission(admissions).groupBy(SID).agg(
        F.max("hospital_los").alias("duracao_internacao"),
        F.count_distinct("hadm_id").alias("num_admissoes_hospital"))
    diags = diagnoses_icd.groupBy(SID).agg(F.count_distinct("icd_code").alias("num_diagnosticos"))
    procs = procedureevents.groupBy(SID).agg(
        F.count_distinct("ordercategoryname").alias("num_procedimentos"))
    out = stays.join(adm, SID, "full").join(diags, SID, "full").join(procs, SID, "full")
    return out.select(SID, "num_admissoes_uti", "total_icu_los", "num_diagnosticos",
                      "num_procedimentos", "duracao_internacao", "num_admissoes_hospital")


def admission_stay_waits(admissions: DataFrame, icustays: DataFrame) -> DataFrame:
    """Every admission row paired with each stay of the same admission (or alone),
    with the signed wait in days from admission to ICU entry."""
    adm = admissions.select(SID, "hadm_id", F.col("row_ord").alias("adm_ord"), "admittime")
    stays = icustays.select(SID, "hadm_id", F.col("row_ord").alias("stay_ord"), "intime")
    return (adm.join(stays, [SID, "hadm_id"], "left")
            .withColumn("wait", fractional_days("admittime", "intime")))


def time_to_icu_parts(admissions: DataFrame,
                      icustays: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per patient, the wait of the first-listed pair (by admission, then stay
    feed position) and the number of distinct (patient, wait) pairs, NULL a
    value of its own; and the distinct non-null (patient, wait) pairs, the
    population of the fill median."""
    waits = admission_stay_waits(admissions, icustays)
    # the first pair by admission, then stay position (an admission without a
    # stay first): an aggregate, so a patient with many pairs is combined
    # inside each task before the shuffle instead of sorted in one
    first = F.struct(F.col("adm_ord"), F.col("stay_ord").isNotNull(), F.col("stay_ord"))
    per_patient = (waits
                   .groupBy(SID).agg(
                       F.min_by(F.col("wait"), first).alias("first_wait"),
                       (F.count_distinct("wait")
                        + F.max(F.col("wait").isNull().cast("int"))).cast("long")
                       .alias("pair_count")))
    distinct_waits = waits.where(F.col("wait").isNotNull()).select(SID, "wait").distinct()
    return per_patient, distinct_waits


def wait_median(distinct_waits: DataFrame) -> float | None:
    """Exact median of the distinct waits; one scalar to the driver."""
    found = exact_median(distinct_waits, None, "wait").collect()
    return found[0]["median"] if found else None


def time_to_icu(admissions: DataFrame, icustays: DataFrame) -> DataFrame:
    """Days from admission to ICU entry for each patient's first-listed pair.

    A patient whose first pair has no wait takes the exact median wait over
    all distinct pairs. ``pair_count`` is the patient's number of distinct
    pairs.
    """
    per_patient, distinct_waits = time_to_icu_parts(admissions, icustays)
    median = wait_median(distinct_waits)
    return per_patient.select(
        SID, F.coalesce(F.col("first_wait"), F.lit(median).cast("double")).alias("tempo_antes_uti"),
        "pair_count")


def _first_last_spread(value: Column, order: Column) -> Column:
    present = F.when(value.isNotNull(), order)
    return F.max_by(value, present) - F.min_by(value, present)


def lab_statistics(labevents: DataFrame) -> DataFrame:
    """Pooled sample variance, last minus first value in feed order, and row count."""
    v, o = F.col("valuenum"), F.col("row_ord")
    return labevents.groupBy(SID).agg(
        F.var_samp(v).alias("variancia_exames_lab"),
        _first_last_spread(v, o).alias("dif_exames"),
        F.count("itemid").alias("num_exames_lab"))


def lab_statistics_by_item(labevents: DataFrame) -> DataFrame:
    """The lab statistics per patient and lab test."""
    v, o = F.col("valuenum"), F.col("row_ord")
    return (labevents.where(F.col("itemid").isNotNull()).groupBy(SID, "itemid").agg(
        F.var_samp(v).alias("variance"), _first_last_spread(v, o).alias("dif"),
        F.count(F.lit(1)).alias("n_rows")))


def first_values(events: DataFrame, items: dict[int, str]) -> DataFrame:
    """First non-null value of each listed item per patient, by feed position.

    One row per patient with at least one such value; an item the patient
    lacks is NULL. The filter reaches the scan; one conditional ``min_by``
    per item keeps the aggregation a single hash aggregate.
    """
    picked = events.where(F.col("itemid").isin(*items) & F.col("valuenum").isNotNull())
    aggs = []
    for item, name in items.items():
        mine = F.col("itemid") == item
        aggs.append(F.min_by(F.when(mine, F.col("valuenum")),
                             F.when(mine, F.col("row_ord"))).alias(name))
    return picked.groupBy(SID).agg(*aggs)


def first_vitals(chartevents: DataFrame) -> DataFrame:
    """First heart rate and respiratory rate per patient."""
    return first_values(chartevents, VITAL_ITEMS)


def first_labs(labevents: DataFrame, items: dict[int, str] | None = None) -> DataFrame:
    """First lactate, creatinine and total bilirubin per patient, named by test id."""
    return first_values(labevents, items or LAB_ITEMS)


def first_value_per_patient_item(labevents: DataFrame) -> DataFrame:
    """First non-null result of every test for every patient, in long form."""
    return (labevents.where(F.col("itemid").isNotNull() & F.col("valuenum").isNotNull())
            .groupBy(SID, "itemid").agg(
                F.min_by("valuenum", "row_ord").alias("valuenum"),
                F.min("row_ord").alias("first_row_ord")))


# Per-patient rows before any median fill: the wait of the first pair stays
# raw, since its fill value is a median over all patients.
PATIENT_ROW_COLUMNS = ([(c, t) for c, t in FEATURE_TABLE_COLUMNS if c != "tempo_antes_uti"]
                       + [("first_wait", "double"), ("pair_weight", "long")])


def derived_columns() -> dict[str, Column]:
    """Ratios and logarithm made from other features; NULL outside their domain."""
    return {
        "razao_diagnosticos_admissoes": F.try_divide(
            F.col("num_diagnosticos").cast("double"), F.col("num_admissoes_hospital") + 1),
        "razao_uti_hosp": F.try_divide(F.col("total_icu_los"), F.col("duracao_internacao") + 1),
        "log_dif_exames": F.when(F.col("dif_exames") > -1, F.log1p("dif_exames")),
    }


def patient_feature_rows(patients: DataFrame, admissions: DataFrame, icustays: DataFrame,
                         diagnoses_icd: DataFrame, prescriptions: DataFrame,
                         procedureevents: DataFrame, labevents: DataFrame,
                         chartevents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every feature that depends on one patient's own rows only, one row per
    patient row, and the patients' distinct waits.

    Features a patient has no source rows for are NULL, except the treatment
    flags, which are 0. Each row depends on nothing outside its patient, so
    rows of patients without new source rows can be kept as stored.
    """
    base = patients.select(
        SID,
        F.when(F.col("gender") == "M", 1).when(F.col("gender") == "F", 0).cast("int")
        .alias("gender"),
        "anchor_age")
    waits, distinct_waits = time_to_icu_parts(admissions, icustays)
    parts = [
        outcome_labels(patients, admissions, icustays).select(SID, "target"),
        utilization_features(icustays, admissions, diagnoses_icd, procedureevents),
        waits,
        lab_statistics(labevents),
        treatment_flags(patients, procedureevents, prescriptions),
        first_vitals(chartevents),
        first_labs(labevents),
    ]
    out = base
    for part in parts:
        out = out.join(part, SID, "left")
    out = out.withColumns({
        **derived_columns(),
        "pair_weight": F.greatest(F.coalesce(F.col("pair_count"), F.lit(1)), F.lit(1)),
    })
    rows = out.select(*[F.col(c).cast(t).alias(c) for c, t in PATIENT_ROW_COLUMNS])
    return rows, distinct_waits


def fill_waits(rows: DataFrame, median: float | None) -> DataFrame:
    """Feature table columns plus pair weight, the missing first wait taking
    the median wait."""
    wait = F.coalesce(F.col("first_wait"), F.lit(median).cast("double"))
    return rows.withColumn("tempo_antes_uti", wait).select(
        *[F.col(c).cast(t).alias(c) for c, t in FEATURE_TABLE_COLUMNS],
        F.col("pair_weight").cast("long"))


def feature_table_unfilled(patients: DataFrame, admissions: DataFrame, icustays: DataFrame,
                           diagnoses_icd: DataFrame, prescriptions: DataFrame,
                           procedureevents: DataFrame, labevents: DataFrame,
                           chartevents: DataFrame) -> DataFrame:
    """The feature table before the five median fills, plus each patient's
    pair weight; the first wait is already filled with the median wait."""
    rows, distinct_waits = patient_feature_rows(
        patients, admissions, icustays, diagnoses_icd, prescriptions, procedureevents,
        labevents, chartevents)
    return fill_waits(rows, wait_median(distinct_waits))


def _long(df: DataFrame, columns: list[str], weight: str | None = None) -> DataFrame:
    extra = [F.col(weight)] if weight else []
    return df.select(*extra, F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
        for c in columns])).alias("r")).select(*extra, "r.feature", "r.value")


def fill_inputs(patients: DataFrame, admissions: DataFrame, icustays: DataFrame,
                labevents: DataFrame, chartevents: DataFrame) -> DataFrame:
    """The five filled columns and the pair weight of each patient, as in the
    unfilled feature table but read from the tables behind these columns only."""
    pairs, _ = time_to_icu_parts(admissions, icustays)
    rows = patients.select(SID)
    for part in (pairs.select(SID, "pair_count"), first_vitals(chartevents), first_labs(labevents)):
        rows = rows.join(part, SID, "left")
    return rows.select(*FILLED_COLUMNS,
                       F.greatest(F.coalesce("pair_count", F.lit(1)), F.lit(1)).cast("long").alias("pair_weight"))


def fill_medians(unfilled: DataFrame) -> DataFrame:
    """Pair-weighted exact medians of the five filled columns.

    Each patient's non-null value counts ``pair_weight`` times; ``non_null``
    counts patients once. One row per column, median NULL when the column
    has no value.
    """
    long = _long(unfilled, FILLED_COLUMNS, "pair_weight")
    medians = exact_median(long, "feature", "value", "pair_weight")
    counts = long.groupBy("feature").agg(F.count("value").alias("non_null"))
    return (counts.join(medians.select("feature", "median"), "feature", "left")
            .select("feature", "median", "non_null"))


def apply_fill(unfilled: DataFrame, medians: DataFrame) -> DataFrame:
    """Fill the five columns with their medians; drops the pair weight."""
    # one row of five medians: a bounded broadcast
    wide = medians.groupBy().pivot("feature", FILLED_COLUMNS).agg(F.first("median"))
    wide = wide.select(*[F.col(c).alias(f"_m_{c}") for c in FILLED_COLUMNS])
    filled = unfilled.crossJoin(F.broadcast(wide))
    return filled.select(*[
        (F.coalesce(F.col(c), F.col(f"_m_{c}")) if c in FILLED_COLUMNS else F.col(c))
        .cast(t).alias(c) for c, t in FEATURE_TABLE_COLUMNS])


def build_feature_table(patients: DataFrame, admissions: DataFrame, icustays: DataFrame,
                        diagnoses_icd: DataFrame, prescriptions: DataFrame,
                        procedureevents: DataFrame, labevents: DataFrame,
                        chartevents: DataFrame) -> DataFrame:
    """The 25-column per-patient feature table, medians filled.

    The unfilled table is read three times (medians, counts, fill), so it is
    checkpointed once to the session's checkpoint folder; that also cuts
    the long lineage of joins behind it.
    """
    unfilled = feature_table_unfilled(patients, admissions, icustays, diagnoses_icd,
                                      prescriptions, procedureevents, labevents, chartevents)
    work_root(unfilled.sparkSession)
    unfilled = unfilled.checkpoint(eager=True)
    return apply_fill(unfilled, fill_medians(unfilled))


def feature_table_profile(features: DataFrame) -> DataFrame:
    """Row count, non-null count, min, max, mean and exact median of every column."""
    columns = [c for c, _ in FEATURE_TABLE_COLUMNS if c != SID]
    long = _long(features, columns)
    stats = long.groupBy(F.col("feature").alias("column_name")).agg(
        F.count(F.lit(1)).alias("rows"), F.count("value").alias("non_null"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"))
    medians = exact_median(long, "feature", "value").select(
        F.col("feature").alias("column_name"), F.col("median").alias("median_value"))
    return stats.join(medians, "column_name", "left").select(
        "column_name", "rows", "non_null", "min_value", "max_value", "mean_value",
        "median_value")
