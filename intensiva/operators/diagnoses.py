"""Diagnosis categories by an ordered keyword rule list.

A dictionary title takes the category of the first rule with a word inside
its lower-cased text; anything else, and a missing title, is ``Outros``.
Diagnoses join the dictionary on the code text alone, so a code listed
under two coding versions reaches both titles.

The dictionary does not grow with the patient data (a few thousand codes),
so the classified code list is broadcast to the diagnosis scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intensiva.functions.text import first_matching_rule
from intensiva.operators.cohorts import SID

# Ordered (words, category) rules for diagnosis titles; the first match wins.
CATEGORY_RULES: list[tuple[list[str], str]] = [
    (["tobacco", "smoking"], "Tabagismo"),
    (["lipid", "hyperlipidemia"], "Hiperlipidemia"),
    (["hypertension"], "Hipertensão"),
    (["diabetes"], "Diabetes"),
    (["anemia"], "Anemia"),
    (["atrial fibrillation"], "Fibrilação Atrial"),
    (["coronary atherosclerosis"], "Aterosclerose Coronária"),
]
# Category of titles that match no rule, of missing titles and unknown codes.
OTHER_CATEGORY = "Outros"


def diagnosis_title_categories(d_icd_diagnoses: DataFrame) -> DataFrame:
    """One category per dictionary row (code, version)."""
    return d_icd_diagnoses.select(
        "icd_code", "icd_version",
        first_matching_rule("long_title", CATEGORY_RULES, OTHER_CATEGORY).alias("category"))


def patient_categories(diagnoses_icd: DataFrame, d_icd_diagnoses: DataFrame,
                       population: DataFrame, distinct: bool = True) -> DataFrame:
    """(subject_id, category) pairs of the population's diagnoses, distinct
    unless ``distinct`` is False (for sketch counting, which ignores repeats)."""
    code_categories = (diagnosis_title_categories(d_icd_diagnoses)
                       .select("icd_code", "category").distinct())
    diags = diagnoses_icd.select(SID, "icd_code")
    diags = (diags.distinct() if distinct else diags).join(population, SID, "left_semi")
    pairs = (diags.join(code_categories, "icd_code", "left")
             .select(SID, F.coalesce(F.col("category"), F.lit(OTHER_CATEGORY)).alias("category")))
    return pairs.distinct() if distinct else pairs


def diagnosis_categories(diagnoses_icd: DataFrame, d_icd_diagnoses: DataFrame,
                         icu_cohort: DataFrame) -> DataFrame:
    """Distinct ICU patients per category; a patient counts in every category reached."""
    return (patient_categories(diagnoses_icd, d_icd_diagnoses, icu_cohort)
            .groupBy("category").agg(F.count(F.lit(1)).alias("patients")))


def diagnosis_category_mortality(diagnoses_icd: DataFrame, d_icd_diagnoses: DataFrame,
                                 icu_cohort: DataFrame, icu_dead: DataFrame) -> DataFrame:
    """ICU patients and ICU deaths per category."""
    pairs = patient_categories(diagnoses_icd, d_icd_diagnoses, icu_cohort)
    marked = pairs.join(icu_dead.select(SID, F.lit(1).alias("_dead")), SID, "left")
    return (marked.groupBy("category").agg(
        F.count(F.lit(1)).alias("patients"),
        F.count("_dead").alias("deaths"))
        .withColumn("mortality_pct", F.col("deaths") * 100.0 / F.col("patients")))
