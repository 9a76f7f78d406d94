"""Zone-free time parsing and elapsed-time arithmetic.

Time texts are accepted only in one exact form and only when they name a
real calendar instant; anything else (empty text, words, February 30, hour
24, second 60) becomes NULL. Parsing builds TIMESTAMP_NTZ values from the
text's fields, so the session time zone and daylight saving never shift a
value or a duration.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

_MICROS_PER_DAY = 86_400_000_000.0
_MICROS_PER_HOUR = 3_600_000_000.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _field(text: Column, start: int, length: int) -> Column:
    return F.substring(text, start, length).cast("int")


def parse_datetime_text(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to TIMESTAMP_NTZ; invalid text to NULL."""
    text = _col(c)
    seconds = _field(text, 18, 2)
    return F.when(
        text.rlike(DATETIME_PATTERN) & (seconds <= 59),
        F.try_make_timestamp_ntz(
            _field(text, 1, 4), _field(text, 6, 2), _field(text, 9, 2),
            _field(text, 12, 2), _field(text, 15, 2), seconds),
    )


def parse_date_text(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text to TIMESTAMP_NTZ at midnight; invalid text to NULL."""
    text = _col(c)
    return F.when(
        text.rlike(DATE_PATTERN),
        F.try_make_timestamp_ntz(
            _field(text, 1, 4), _field(text, 6, 2), _field(text, 9, 2),
            F.lit(0), F.lit(0), F.lit(0)),
    )


def parse_time_text(c: Column | str, form: str) -> Column:
    """Parse with the accepted ``form``: ``'datetime'`` or ``'date'``."""
    if form == "datetime":
        return parse_datetime_text(c)
    if form == "date":
        return parse_date_text(c)
    raise ValueError(f"unknown time text form {form!r}")


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Microseconds between two wall-clock times, whatever the session time zone."""
    elapsed = _col(end).cast("timestamp_ntz") - _col(start).cast("timestamp_ntz")
    parts = (("DAY", 86_400_000_000), ("HOUR", 3_600_000_000), ("MINUTE", 60_000_000), ("SECOND", 1_000_000))
    return sum((F.extract(F.lit(unit), elapsed) * F.lit(micros).cast("long") for unit, micros in parts),
               F.lit(0)).cast("long")


def fractional_days(start: Column | str, end: Column | str) -> Column:
    """Signed days from ``start`` to ``end``, exact to the microsecond."""
    return elapsed_micros(start, end) / F.lit(_MICROS_PER_DAY)


def fractional_hours(start: Column | str, end: Column | str) -> Column:
    """Signed hours from ``start`` to ``end``, exact to the microsecond."""
    return elapsed_micros(start, end) / F.lit(_MICROS_PER_HOUR)


def whole_days(start: Column | str, end: Column | str) -> Column:
    """Elapsed days floored, so minus twelve hours is -1 (not ``datediff``)."""
    return F.floor(fractional_days(start, end))


def hour_start(c: Column | str) -> Column:
    """Truncate a TIMESTAMP_NTZ to its hour, without any time zone."""
    ts = _col(c)
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))
