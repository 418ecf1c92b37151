"""Table specifications: the single description of every staging and star table.

A ``TableSpec`` drives parsing (which JSON keys fill which column), typing, validation
(required columns, widths, integer ranges), DDL and the physical layout of written tables,
so the music schema below is one instance of general operators.
"""

from __future__ import annotations

from dataclasses import dataclass

# Integer ranges of the declared column types.
SMALLINT_RANGE = (-32768, 32767)
INT_RANGE = (-2147483648, 2147483647)

# Kinds of staged columns:
#   text   - kept unchanged; its UTF-8 byte length is checked against a width
#   whole  - a number truncated toward zero to a whole number, stored as decimal(18,0)
#   int    - a whole number checked against an integer range
#   digits - an id written as decimal digits; empty text means "no id"


@dataclass(frozen=True)
class Column:
    name: str
    sql_type: str
    kind: str
    width: int | None = None
    int_range: tuple[int, int] | None = None
    max_digits: int | None = None


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    generated_key: str | None = None
    required: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    distribute_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    replicated: bool = False

    @property
    def input_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def output_names(self) -> list[str]:
        lead = [self.generated_key] if self.generated_key else []
        return lead + self.input_names

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    def ddl(self) -> str:
        lead = [f"`{self.generated_key}` BIGINT"] if self.generated_key else []
        return ", ".join(lead + [f"`{c.name}` {c.sql_type.upper()}" for c in self.columns])


def _text(name: str, width: int) -> Column:
    return Column(name, "string", "text", width=width)


# Staged activity-log records: 18 columns loaded from each JSON log record, plus a generated key.
STAGING_EVENTS = TableSpec(
    name="staging_events_table",
    generated_key="stagingEventId",
    columns=(
        _text("artist", 500),
        _text("auth", 20),
        _text("firstName", 500),
        _text("gender", 1),
        Column("itemInSession", "smallint", "int", int_range=SMALLINT_RANGE),
        _text("lastName", 500),
        Column("length", "decimal(18,0)", "whole"),
        _text("level", 10),
        _text("location", 500),
        _text("method", 20),
        _text("page", 500),
        Column("registration", "decimal(18,0)", "whole"),
        Column("sessionId", "bigint", "int"),
        _text("song", 256),
        Column("status", "smallint", "int", int_range=SMALLINT_RANGE),
        Column("ts", "bigint", "int"),
        _text("userAgent", 500),
        Column("userId", "bigint", "digits", max_digits=18),
    ),
)

# Staged song catalogue records: ten columns per song document, plus a generated key.
STAGING_SONGS = TableSpec(
    name="staging_songs_table",
    generated_key="staging_song_id",
    columns=(
        Column("num_songs", "int", "int", int_range=INT_RANGE),
        _text("artist_id", 20),
        Column("artist_latitude", "decimal(18,0)", "whole"),
        Column("artist_longitude", "decimal(18,0)", "whole"),
        _text("artist_location", 500),
        _text("artist_name", 500),
        _text("song_id", 20),
        _text("title", 500),
        Column("duration", "decimal(18,0)", "whole"),
        Column("year", "smallint", "int", int_range=SMALLINT_RANGE),
    ),
    required=("num_songs", "artist_id", "artist_name", "song_id", "title", "duration", "year"),
)

# Declared limits of the staging types, checked literally by the domain audit. The load
# itself accepts wider session and listener ids (they are stored as bigint).
DECLARED_EVENT_SMALLINTS = ("itemInSession", "sessionId", "status", "userId")

USERS = TableSpec(
    name="users",
    columns=(
        Column("user_id", "bigint", "int"),
        _text("first_name", 500),
        _text("last_name", 500),
        _text("gender", 1),
        _text("level", 10),
    ),
    required=("level",),
    key=("user_id",),
    sort_by=("level", "gender", "first_name", "last_name"),
    replicated=True,
)

SONGS = TableSpec(
    name="songs",
    columns=(
        _text("song_id", 20),
        _text("title", 500),
        _text("artist_id", 20),
        Column("year", "smallint", "int", int_range=SMALLINT_RANGE),
        Column("duration", "decimal(18,0)", "whole"),
    ),
    required=("title", "artist_id", "year", "duration"),
    key=("song_id",),
    sort_by=("year", "title", "duration"),
    replicated=True,
)

ARTISTS = TableSpec(
    name="artists",
    columns=(
        _text("artist_id", 20),
        _text("name", 500),
        _text("location", 500),
        Column("latitude", "decimal(18,0)", "whole"),
        Column("longitude", "decimal(18,0)", "whole"),
    ),
    required=("name",),
    key=("artist_id",),
    sort_by=("name", "location"),
    replicated=True,
)

TIME = TableSpec(
    name="time",
    columns=(
        Column("start_time", "timestamp_ntz", "time"),
        Column("hour", "smallint", "int"),
        Column("day", "smallint", "int"),
        Column("week", "smallint", "int"),
        Column("month", "smallint", "int"),
        Column("year", "smallint", "int"),
        Column("weekday", "smallint", "int"),
    ),
    required=("hour", "day", "week", "month", "year", "weekday"),
    key=("start_time",),
    distribute_by=("start_time",),
    sort_by=("year", "month", "day"),
)

SONGPLAYS = TableSpec(
    name="songplays",
    columns=(
        Column("songplay_id", "bigint", "int"),
        Column("start_time", "bigint", "int"),
        Column("user_id", "bigint", "int"),
        _text("level", 10),
        _text("song_id", 20),
        _text("artist_id", 20),
        Column("session_id", "bigint", "int"),
        _text("location", 500),
        _text("user_agent", 500),
    ),
    key=("songplay_id",),
    distribute_by=("start_time",),
    sort_by=("level", "start_time"),
)

STAGING_SPECS = (STAGING_EVENTS, STAGING_SONGS)
DIMENSION_SPECS = (USERS, SONGS, ARTISTS, TIME)
STAR_SPECS = (USERS, SONGS, ARTISTS, TIME, SONGPLAYS)
# Creation order: staging, then dimensions, then the fact that references them.
ALL_SPECS = STAGING_SPECS + STAR_SPECS
