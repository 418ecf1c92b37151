"""Time functions over epoch milliseconds.

All results are wall-clock times without a zone (``timestamp_ntz``) built by adding an
interval to 1970-01-01 00:00:00, so they never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def epoch_start() -> Column:
    """1970-01-01 00:00:00 as a zone-free timestamp."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_timestamp(ms: Column | str) -> Column:
    """Whole seconds: the epoch plus ``ms / 1000`` with the remainder dropped (toward zero)."""
    m = _col(ms).cast("bigint")
    return F.timestamp_add("MILLISECOND", m - m % 1000, epoch_start())


def epoch_millis_to_timestamp(ms: Column | str) -> Column:
    """The epoch plus ``ms`` milliseconds, keeping the milliseconds."""
    return F.timestamp_add("MILLISECOND", _col(ms).cast("bigint"), epoch_start())


def event_millis(ts: Column | str) -> Column:
    """Epoch milliseconds of an event time that some clocks write in seconds.

    Values from 0 to 99,999,999,999 are taken as seconds; as milliseconds they would lie before March 1973.
    """
    t = _col(ts).cast("bigint")
    return F.when(t.between(0, 99_999_999_999), t * 1000).otherwise(t)


def extract_hour(ts: Column | str) -> Column:
    """Hour of day, 0-23, as smallint."""
    return F.hour(_col(ts)).cast("smallint")


def extract_day(ts: Column | str) -> Column:
    """Day of month, 1-31, as smallint."""
    return F.dayofmonth(_col(ts)).cast("smallint")


def extract_week(ts: Column | str) -> Column:
    """ISO 8601 week number, 1-53 (late December can be week 1), as smallint."""
    return F.weekofyear(_col(ts)).cast("smallint")


def extract_month(ts: Column | str) -> Column:
    """Month, 1-12, as smallint."""
    return F.month(_col(ts)).cast("smallint")


def extract_year(ts: Column | str) -> Column:
    """Calendar year (not the ISO week year), as smallint."""
    return F.year(_col(ts)).cast("smallint")


def extract_weekday(ts: Column | str) -> Column:
    """Day of week with 0 for Sunday through 6 for Saturday, as smallint."""
    return (F.dayofweek(_col(ts)) - 1).cast("smallint")


def utc_date(ms: Column | str) -> Column:
    """Calendar date of the epoch plus ``ms`` milliseconds."""
    return epoch_millis_to_timestamp(ms).cast("date")


def week_start(ms: Column | str) -> Column:
    """Monday (ISO week start) on or before the epoch plus ``ms`` milliseconds, as a date."""
    day = utc_date(ms)
    # dayofweek: 1 Sunday .. 7 Saturday; days since Monday = (dayofweek + 5) % 7.
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)


def hour_start(ms: Column | str) -> Column:
    """The epoch plus ``ms`` milliseconds truncated to the whole hour, without a zone."""
    m = _col(ms).cast("bigint")
    return epoch_millis_to_timestamp(F.floor(m / F.lit(3_600_000)) * F.lit(3_600_000))
