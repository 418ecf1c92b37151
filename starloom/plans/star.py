"""Builders of the star schema from staged rows.

Dimensions keep one whole staged row per key: the first by a fixed order with nulls last
and strings by code point (see :func:`starloom.operators.relational.first_per_key`). The
fact matches staged log records to the song catalogue on title, artist name and
whole-second length, comparing text without trailing spaces.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import match_key
from starloom.functions.time import (
    epoch_to_timestamp,
    extract_day,
    extract_hour,
    extract_month,
    extract_week,
    extract_weekday,
    extract_year,
)
from starloom.operators.relational import Order, add_surrogate_key, drop_null_keys, first_per_key

USER_ORDER = ("first_name", "last_name", "gender", "level")
SONG_ORDER = ("title", "artist_id", "year", "duration")
ARTIST_ORDER = ("name", "location", "latitude", "longitude")
SONG_PAGE = "NextSong"


def build_users(staged_events: DataFrame, pick: str = "first") -> DataFrame:
    """One row per non-null ``userId``: user_id, first_name, last_name, gender, level.

    ``pick='first'`` keeps the alphabetically first row by first_name, last_name, gender,
    level. ``pick='latest'`` keeps the row with the greatest ``ts`` (null is oldest), ties
    broken the same alphabetical way, so level is the current subscription.
    """
    rows = drop_null_keys(staged_events, ["userId"]).select(
        F.col("userId").cast("bigint").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
        "ts",
    )
    if pick == "first":
        return first_per_key(rows.drop("ts"), ["user_id"], USER_ORDER)
    if pick == "latest":
        order = [Order("ts", ascending=False, nulls_last=True), *USER_ORDER]
        return first_per_key(rows, ["user_id"], order).drop("ts")
    raise ValueError("pick must be 'first' or 'latest'")


def build_songs(staged_songs: DataFrame) -> DataFrame:
    """One row per non-null ``song_id``: song_id, title, artist_id, year, duration."""
    rows = drop_null_keys(staged_songs, ["song_id"]).select("song_id", "title", "artist_id", "year", "duration")
    return first_per_key(rows, ["song_id"], SONG_ORDER)


def build_artists(staged_songs: DataFrame) -> DataFrame:
    """One row per non-null ``artist_id``: artist_id, name, location, latitude, longitude."""
    rows = drop_null_keys(staged_songs, ["artist_id"]).select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    )
    return first_per_key(rows, ["artist_id"], ARTIST_ORDER)


def time_attributes(start_time: str = "start_time") -> list:
    """hour, day, ISO week, month, calendar year and weekday (0 Sunday) of a timestamp."""
    ts = F.col(start_time)
    return [
        extract_hour(ts).alias("hour"),
        extract_day(ts).alias("day"),
        extract_week(ts).alias("week"),
        extract_month(ts).alias("month"),
        extract_year(ts).alias("year"),
        extract_weekday(ts).alias("weekday"),
    ]


def build_time(staged_events: DataFrame, distinct: bool = False) -> DataFrame:
    """Time rows for staged records with a ``ts``: start_time and its parts.

    By default one row per record, repeats included. ``distinct=True`` gives one row per
    second; it deduplicates the single start_time column before deriving the parts, so
    only that column is shuffled.
    """
    times = drop_null_keys(staged_events, ["ts"]).select(epoch_to_timestamp("ts").alias("start_time"))
    if distinct:
        times = times.distinct()
    return times.select("start_time", *time_attributes())


def song_catalogue(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Songs joined to their artist: song_id, artist_id, song, artist, length."""
    return songs.join(artists, "artist_id", "inner").select(
        "song_id",
        "artist_id",
        F.col("title").alias("song"),
        F.col("name").alias("artist"),
        F.col("duration").alias("length"),
    )


def match_events(events: DataFrame, catalogue: DataFrame, attributes: Sequence[str] = ()) -> DataFrame:
    """Pairs of staged records and catalogue entries with equal title, artist and length.

    Text keys compare without trailing spaces; nulls never match. The returned frame keeps
    every event column plus ``song_id``, ``artist_id`` and the entry's ``attributes``.
    """
    ev = events.withColumns(
        {"_k_song": match_key(F.col("song")), "_k_artist": match_key(F.col("artist")), "_k_length": F.col("length")}
    )
    cat = catalogue.select(
        match_key(F.col("song")).alias("_k_song"),
        match_key(F.col("artist")).alias("_k_artist"),
        F.col("length").alias("_k_length"),
        F.col("song_id"),
        F.col("artist_id"),
        *attributes,
    )
    return ev.join(cat, ["_k_song", "_k_artist", "_k_length"], "inner").drop("_k_song", "_k_artist", "_k_length")


def build_songplays(
    staged_events: DataFrame,
    catalogue: DataFrame,
    page: str | None = None,
    id_offset: int = 0,
    attributes: Sequence[str] = (),
) -> DataFrame:
    """The songplays fact: one row per matching pair of staged record and catalogue entry.

    No filter on page, user or time unless ``page`` is given (e.g. ``'NextSong'``).
    start_time is the raw ``ts`` in milliseconds; level, session and client come from the
    record. ``songplay_id`` is unique, starting at ``id_offset``. ``attributes`` are further
    catalogue columns to keep on each songplay, which saves joining them later.
    """
    events = staged_events
    if page is not None:
        events = events.where(F.col("page") == F.lit(page))
    events = events.select("ts", "userId", "level", "sessionId", "location", "userAgent", "song", "artist", "length")
    matched = match_events(events, catalogue, attributes)
    facts = matched.select(
        F.col("ts").alias("start_time"),
        F.col("userId").cast("bigint").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").cast("bigint").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
        *attributes,
    )
    return add_surrogate_key(facts, "songplay_id", id_offset)
