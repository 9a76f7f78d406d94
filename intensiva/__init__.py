"""Spark-native analytics for intensive-care records.

The package turns clinical tables (patients, admissions, ICU stays,
diagnoses, prescriptions, procedures, lab results and bedside readings)
into cohorts, mortality labels, treatment comparisons, a per-patient
feature table and an explained logistic mortality model. Every job is a
DataFrame plan: Spark partitions, shuffles and aggregates the work.
"""

__version__ = "0.1.0"
