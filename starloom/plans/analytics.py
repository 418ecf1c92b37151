"""Questions the star schema exists to answer: popular songs and artists, traffic by time
of day, listener profiles, catalogue mix, and a wide view for ad hoc aggregation.

Every report aggregates with a map-side partial step before its shuffle; top-k reports
merge at most k rows per partition; dimension lookups are joined after aggregation, when
the side carrying the fact has already shrunk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.text import state_codes
from starloom.functions.time import epoch_to_timestamp, utc_date
from starloom.operators.graph import cooccurrence_counts
from starloom.operators.relational import top_k
from starloom.plans.star import build_songplays, time_attributes
from starloom.plans.warehouse import replicate_dimension
from starloom.session import shared_dir


def top_songs(songplays: DataFrame, songs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most played songs: rank, song_id, title, plays (ties by song_id)."""
    counts = songplays.groupBy("song_id").agg(F.count(F.lit(1)).alias("plays"))
    top = top_k(counts, [F.col("plays").desc(), F.col("song_id").asc()], k)
    titled = top.join(songs.select("song_id", "title"), "song_id", "left")
    return titled.select("rank", "song_id", "title", "plays")


def top_artists(songplays: DataFrame, artists: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most played artists: rank, artist_id, name, plays (ties by artist_id)."""
    counts = songplays.groupBy("artist_id").agg(F.count(F.lit(1)).alias("plays"))
    top = top_k(counts, [F.col("plays").desc(), F.col("artist_id").asc()], k)
    named = top.join(artists.select("artist_id", "name"), "artist_id", "left")
    return named.select("rank", "artist_id", "name", "plays")


def _play_times(songplays: DataFrame) -> DataFrame:
    plays = songplays.where(F.col("start_time").isNotNull())
    return plays.withColumn("start_ts", epoch_to_timestamp("start_time"))


def traffic_by_hour(songplays: DataFrame) -> DataFrame:
    """Plays and distinct listeners per hour of day (plays without a time left out)."""
    plays = _play_times(songplays).withColumn("hour", F.hour("start_ts").cast("smallint"))
    return plays.groupBy("hour").agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("listeners")
    )


def weekday_hour_traffic(songplays: DataFrame) -> DataFrame:
    """Plays and distinct listeners per weekday (0 Sunday) and hour of day."""
    plays = _play_times(songplays).select(
        (F.dayofweek("start_ts") - 1).cast("smallint").alias("weekday"),
        F.hour("start_ts").cast("smallint").alias("hour"),
        "user_id",
    )
    return plays.groupBy("weekday", "hour").agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("listeners")
    )


def user_activity(songplays: DataFrame, users: DataFrame) -> DataFrame:
    """Per known listener with plays: level, gender, plays, distinct sessions and songs."""
    per_user = (
        songplays.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.countDistinct("session_id").alias("sessions"),
            F.countDistinct("song_id").alias("songs"),
        )
    )
    joined = per_user.join(users.select("user_id", "level", "gender"), "user_id", "left")
    return joined.select("user_id", "level", "gender", "plays", "sessions", "songs")


def plays_by_level_decade(songplays: DataFrame, songs: DataFrame) -> DataFrame:
    """Plays per subscription level and release decade (year 0 means unknown: null)."""
    years = songs.select("song_id", "year")
    plays = songplays.select("song_id", "level").join(years, "song_id", "left")
    decade = F.when(F.col("year") != 0, (F.floor(F.col("year") / 10) * 10).cast("int"))
    return plays.groupBy("level", decade.alias("decade")).agg(F.count(F.lit(1)).alias("plays"))


def star_view(staged_events: DataFrame, users: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """The fact with every dimension attribute; one row per songplay.

    Songplays are wide, so they are shuffled as seldom as can be. Song and artist attributes come
    with the catalogue entry that a record matches. Users are broadcast unless they are many.
    Time attributes are derived from start_time directly: the distinct time dimension is a
    pure function of the same second, so deriving them gives the same values as joining it.
    """
    shared_dir(users.sparkSession)
    u = replicate_dimension(
        users.select("user_id", "first_name", "last_name", "gender", F.col("level").alias("user_level")).checkpoint()
    )
    entries = songs.join(artists, "artist_id").select(
        "song_id", "artist_id", F.col("title").alias("song"), F.col("name").alias("artist"), F.col("duration").alias("length"),
        "title", F.col("year").alias("song_year"), "duration",
        F.col("name").alias("artist_name"), F.col("location").alias("artist_location"),
    )
    attributes = ["title", "song_year", "duration", "artist_name", "artist_location"]
    songplays = build_songplays(staged_events, entries, attributes=attributes)
    wide = songplays.join(u, "user_id", "left").withColumn("_start", epoch_to_timestamp("start_time"))
    return wide.select(
        "songplay_id", "start_time", "user_id", "level", "song_id", "artist_id", "session_id",
        "location", "user_agent", "first_name", "last_name", "gender", "user_level", "title",
        "song_year", "duration", "artist_name", "artist_location", *time_attributes("_start"),
    )


def top_songs_per_day(songplays: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most played songs of each UTC calendar day: play_date, rank, song_id, plays."""
    daily = (
        songplays.where(F.col("start_time").isNotNull())
        .groupBy(utc_date("start_time").alias("play_date"), "song_id")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    w = Window.partitionBy("play_date").orderBy(F.col("plays").desc(), F.col("song_id").asc())
    ranked = daily.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("play_date", "rank", "song_id", "plays")


def plays_rollup(songplays: DataFrame) -> DataFrame:
    """Plays per (year, month, day) with month, year and grand-total subtotals."""
    plays = _play_times(songplays).select(
        F.year("start_ts").cast("smallint").alias("year"),
        F.month("start_ts").cast("smallint").alias("month"),
        F.dayofmonth("start_ts").cast("smallint").alias("day"),
    )
    return plays.rollup("year", "month", "day").agg(F.count(F.lit(1)).alias("plays"))


def plays_by_state(songplays: DataFrame) -> DataFrame:
    """Plays and listeners per US state code of the play's location (metro areas count for
    every state they name)."""
    plays = songplays.where(F.col("location").isNotNull()).select(
        F.explode(state_codes(F.col("location"))).alias("state"), "user_id"
    )
    return plays.groupBy("state").agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("listeners")
    )


def artist_reach(songplays: DataFrame, artists: DataFrame) -> DataFrame:
    """Per played artist: name, plays, distinct listeners and distinct paying listeners."""
    per_artist = songplays.groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.countDistinct("user_id").alias("listeners"),
        F.countDistinct(F.when(F.col("level") == F.lit("paid"), F.col("user_id"))).alias("paid_listeners"),
    )
    named = per_artist.join(artists.select("artist_id", "name"), "artist_id", "left")
    return named.select("artist_id", "name", "plays", "listeners", "paid_listeners")


def similar_songs(songplays: DataFrame, k: int = 5) -> DataFrame:
    """For each played song, the ``k`` songs played in the most common sessions.

    There are many more pairs than plays, so songs are numbered in the order of their ids, and pairs are
    counted and ranked by number.
    """
    shared_dir(songplays.sparkSession)
    plays = songplays.where(F.col("session_id").isNotNull()).select("session_id", "song_id").distinct().checkpoint()
    numbers = plays.select("song_id").distinct().orderBy("song_id")
    numbers = numbers.select("song_id", F.monotonically_increasing_id().alias("number")).checkpoint()
    pairs = cooccurrence_counts(plays.join(numbers, "song_id"), "session_id", "number", "sessions")
    w = Window.partitionBy("item").orderBy(F.col("sessions").desc(), F.col("other_item").asc())
    ranked = pairs.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    others = numbers.select(F.col("song_id").alias("other_song_id"), F.col("number").alias("other_item"))
    named = ranked.join(numbers.withColumnRenamed("number", "item"), "item").join(others, "other_item")
    return named.select("song_id", "rank", "other_song_id", "sessions")
