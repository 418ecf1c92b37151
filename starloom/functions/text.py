"""Text functions: key matching, user-agent platforms and US state codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def match_key(c: Column) -> Column:
    """Join form of a text key: trailing spaces do not count when comparing."""
    return F.rtrim(c)


# Client platform rules, tried in order; the first substring found (case-sensitive) wins.
PLATFORM_RULES = (
    ("iPhone", "iOS"),
    ("Android", "Android"),
    ("Macintosh", "macOS"),
    ("Windows", "Windows"),
    ("Linux", "Linux"),
)


def platform_of_agent(agent: Column) -> Column:
    """Platform read from a user-agent text by the first matching rule, else 'other'."""
    expr = None
    for needle, platform in PLATFORM_RULES:
        cond = agent.contains(needle)
        expr = F.when(cond, F.lit(platform)) if expr is None else expr.when(cond, F.lit(platform))
    return expr.otherwise(F.lit("other"))


def state_codes(location: Column) -> Column:
    """Distinct state codes named after the last ', ' of a location ('OR-WA' names two).

    Null when the location has no ', '.
    """
    has_sep = F.locate(", ", location) > 0
    # Text after the last ', ': reverse, cut at the first ' ,', reverse back.
    tail = F.reverse(F.substring_index(F.reverse(location), " ,", 1))
    return F.when(has_sep, F.array_distinct(F.split(tail, "-")))
