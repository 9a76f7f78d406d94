"""Declared schemas of the nine clinical tables, as delivered.

Time texts of admissions, ICU stays and dates of death arrive as strings and
are parsed value by value by :mod:`intensiva.sources.catalog`; event times of
the other tables arrive typed. Every id is a BIGINT.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_D = T.DoubleType()
_I = T.IntegerType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "patients": _schema(
        ("subject_id", _L), ("gender", _S), ("anchor_age", _L), ("anchor_year", _L),
        ("anchor_year_group", _S), ("dod", _S)),
    "admissions": _schema(
        ("subject_id", _L), ("hadm_id", _L), ("admittime", _S), ("dischtime", _S),
        ("deathtime", _S), ("admission_type", _S), ("admission_location", _S),
        ("discharge_location", _S), ("insurance", _S), ("hospital_expire_flag", _I),
        ("row_ord", _L)),
    "icustays": _schema(
        ("subject_id", _L), ("hadm_id", _L), ("stay_id", _L), ("first_careunit", _S),
        ("last_careunit", _S), ("intime", _S), ("outtime", _S), ("los", _D), ("row_ord", _L)),
    "d_icd_diagnoses": _schema(("icd_code", _S), ("icd_version", _L), ("long_title", _S)),
    "diagnoses_icd": _schema(
        ("subject_id", _L), ("hadm_id", _L), ("seq_num", _L), ("icd_code", _S),
        ("icd_version", _L)),
    "prescriptions": _schema(
        ("subject_id", _L), ("hadm_id", _L), ("pharmacy_id", _L), ("starttime", _TS),
        ("stoptime", _TS), ("drug", _S), ("dose_val_rx", _S), ("dose_unit_rx", _S),
        ("route", _S)),
    "procedureevents": _schema(
        ("subject_id", _L), ("hadm_id", _L), ("stay_id", _L), ("starttime", _TS),
        ("endtime", _TS), ("itemid", _L), ("ordercategoryname", _S), ("value", _D),
        ("statusdescription", _S)),
    "labevents": _schema(
        ("labevent_id", _L), ("subject_id", _L), ("hadm_id", _L), ("itemid", _L),
        ("charttime", _TS), ("storetime", _TS), ("value", _S), ("valuenum", _D),
        ("valueuom", _S), ("flag", _S), ("comments", _S), ("row_ord", _L)),
    "chartevents": _schema(
        ("subject_id", _L), ("hadm_id", _L), ("stay_id", _L), ("charttime", _TS),
        ("storetime", _TS), ("itemid", _L), ("value", _S), ("valuenum", _D),
        ("valueuom", _S), ("warning", _I), ("row_ord", _L)),
}

# Time texts parsed at ingest: (table, column, accepted form).
TIME_TEXT_COLUMNS: dict[str, dict[str, str]] = {
    "admissions": {"admittime": "datetime", "dischtime": "datetime", "deathtime": "datetime"},
    "icustays": {"intime": "datetime", "outtime": "datetime"},
    "patients": {"dod": "date"},
}

# Row key used to point back at a source row (feed position, or the patient key).
ROW_KEYS: dict[str, str] = {
    "admissions": "row_ord", "icustays": "row_ord", "patients": "subject_id",
    "labevents": "row_ord", "chartevents": "row_ord",
}

TABLE_NAMES: tuple[str, ...] = tuple(RAW_SCHEMAS)


def typed_schema(table: str) -> T.StructType:
    """Schema of a table after time texts are parsed to TIMESTAMP_NTZ."""
    times = TIME_TEXT_COLUMNS.get(table, {})
    return T.StructType([
        T.StructField(f.name, _TS if f.name in times else f.dataType, True)
        for f in RAW_SCHEMAS[table].fields
    ])
