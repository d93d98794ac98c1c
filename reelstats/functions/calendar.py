"""Calendar columns, all independent of the session time zone.

Dates are handled as ``DateType`` or as epoch days (days since 1970-01-01);
instants are turned into UTC days through their epoch microseconds.  None of
these expressions formats a timestamp in the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MILLIS_PER_DAY = 86_400_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_day(date_col) -> Column:
    """Days since 1970-01-01 of a date."""
    return F.unix_date(_col(date_col))


def utc_epoch_day(ts_col) -> Column:
    """UTC calendar day (as epoch days) of an instant."""
    return F.floor(F.unix_micros(_col(ts_col)) / F.lit(MICROS_PER_DAY)).cast("int")


def utc_date(ts_col) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(utc_epoch_day(ts_col))


def day_label(epoch_day_col) -> Column:
    """'yyyy-MM-dd' text of an epoch day."""
    return F.date_from_unix_date(_col(epoch_day_col)).cast("string")


def month_start(date_col) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(_col(date_col), "month")


def year_month(date_col) -> Column:
    """'YYYY-MM' label with a zero-padded month."""
    d = _col(date_col)
    return F.format_string("%04d-%02d", F.year(d), F.month(d))


def legacy_year_month(date_col) -> Column:
    """Legacy label: 'YYYY-0' and the month number, so October reads 'YYYY-010'."""
    d = _col(date_col)
    return F.format_string("%04d-0%d", F.year(d), F.month(d))


def legacy_label_to_iso(label_col) -> Column:
    """Read a legacy 'YYYY-010'..'YYYY-012' label as 'YYYY-10'..'YYYY-12'; others pass."""
    c = _col(label_col)
    return F.when(c.rlike(r"^\d{4}-01[012]$"), F.concat(F.substring(c, 1, 5), F.substring(c, 7, 2))).otherwise(c)


def month_start_millis(date_col) -> Column:
    """Epoch milliseconds of UTC midnight on the first day of the date's month."""
    return F.unix_date(month_start(date_col)).cast("long") * F.lit(MILLIS_PER_DAY)


def midnight_utc(date_col) -> Column:
    """UTC midnight of a date as a timestamp, usable as an event-time column."""
    return F.timestamp_seconds(F.unix_date(_col(date_col)).cast("long") * F.lit(86_400))
