"""Column-level functions (``Column -> Column``), all built from Spark's own expressions."""

from starloom.functions.text import match_key, platform_of_agent, state_codes
from starloom.functions.time import (
    epoch_millis_to_timestamp,
    epoch_to_timestamp,
    extract_day,
    extract_hour,
    extract_month,
    extract_week,
    extract_weekday,
    extract_year,
    hour_start,
    utc_date,
    week_start,
)

__all__ = [
    "epoch_millis_to_timestamp",
    "epoch_to_timestamp",
    "extract_day",
    "extract_hour",
    "extract_month",
    "extract_week",
    "extract_weekday",
    "extract_year",
    "match_key",
    "platform_of_agent",
    "state_codes",
    "utc_date",
    "hour_start",
    "week_start",
]
