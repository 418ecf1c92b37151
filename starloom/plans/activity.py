"""Analyses of the raw activity log: deliveries, lateness, sessions, listening habits,
subscriptions and churn, funnels and platform mix.

They read every page, not only song plays, and work on ``listen_log`` as delivered (or on
its deduplicated form where the question is about records rather than deliveries).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.text import platform_of_agent
from starloom.functions.time import epoch_millis_to_timestamp, epoch_start, utc_date, week_start
from starloom.operators.dedupe import dedupe_deliveries, distinct_records, repeated_deliveries
from starloom.operators.sequence import followed_within, gap_sessions, peak_overlap_per_day, value_runs

SONG_PAGE = "NextSong"
CANCEL_PAGES = ("Cancel", "Cancellation Confirmation")
CHURN_PAGE = "Cancellation Confirmation"
SESSION_GAP_MS = 1_800_000
SKIP_WINDOW_MS = 30_000
HOUR_MS = 3_600_000
# Order of records within a session: time, then position; ties broken by what was played so
# that results never depend on how equal records happen to be arranged.
SKIP_ORDER = ["ts", "itemInSession", "page", "song", "artist"]


def _known_user() -> F.Column:
    return F.col("userId").isNotNull() & (F.col("userId") != F.lit(""))


def _user_or_null() -> F.Column:
    return F.when(_known_user(), F.col("userId"))


def events_with_timestamps(log: DataFrame) -> DataFrame:
    """Records with ``event_time``: the epoch plus ts milliseconds, milliseconds kept."""
    return log.select(
        "src_file", "sessionId", "itemInSession", "userId", "page", "ts",
        epoch_millis_to_timestamp("ts").alias("event_time"),
    )


def daily_active_users(log: DataFrame) -> DataFrame:
    """Per UTC date of ts: distinct known listeners and records (every page)."""
    return (
        log.where(F.col("ts").isNotNull())
        .groupBy(utc_date("ts").alias("activity_date"))
        .agg(F.countDistinct(_user_or_null()).alias("active_users"), F.count(F.lit(1)).alias("events"))
    )


def approx_daily_listeners(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC date: distinct known listeners estimated with HyperLogLog++ (relative
    standard deviation ``rsd``); repeats never change an estimate."""
    return (
        log.where(F.col("ts").isNotNull() & _known_user())
        .groupBy(utc_date("ts").alias("activity_date"))
        .agg(F.approx_count_distinct("userId", rsd).cast("double").alias("approx_users"))
    )


def page_event_counts(log: DataFrame) -> DataFrame:
    """Per page and auth state: records and distinct known listeners."""
    return log.groupBy("page", "auth").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct(_user_or_null()).alias("users")
    )


def error_rate_by_page(log: DataFrame) -> DataFrame:
    """Per page: requests, responses with status 400 or above, and their share."""
    per_page = log.groupBy("page").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status") >= 400).alias("errors")
    )
    return per_page.withColumn("error_rate", F.col("errors") / F.col("requests"))


def user_agent_platforms(log: DataFrame) -> DataFrame:
    """Per client platform read from the user agent: records and distinct known listeners."""
    return (
        log.where(F.col("userAgent").isNotNull())
        .groupBy(platform_of_agent(F.col("userAgent")).alias("platform"))
        .agg(F.count(F.lit(1)).alias("events"), F.countDistinct(_user_or_null()).alias("listeners"))
    )


def duplicate_log_records(log: DataFrame) -> DataFrame:
    """Records delivered two or more times, with copies and distinct files."""
    return repeated_deliveries(log, ["userId", "sessionId", "itemInSession", "ts", "page"])


def dedupe_log_records(log: DataFrame) -> DataFrame:
    """Each record once, with the earliest file it arrived in."""
    return dedupe_deliveries(log, "src_file")


def file_hour_millis(src_file: F.Column) -> F.Column:
    """Start of the UTC hour named in a log file name (``YYYY-MM-DD-HH-...``), epoch ms."""
    stamp = F.regexp_extract(src_file, r"(\d{4}-\d{2}-\d{2})-(\d{2})-[^/]*$", 1)
    hour = F.regexp_extract(src_file, r"(\d{4}-\d{2}-\d{2})-(\d{2})-[^/]*$", 2)
    ts = F.to_timestamp_ntz(F.concat(stamp, F.lit(" "), hour, F.lit(":00:00")), F.lit("yyyy-MM-dd HH:mm:ss"))
    return F.when(stamp != F.lit(""), F.timestamp_diff("MILLISECOND", epoch_start(), ts))


def late_arrivals(log: DataFrame) -> DataFrame:
    """Rows per whole hour of lateness (file hour start minus ts), for rows an hour or more late."""
    lateness = file_hour_millis(F.col("src_file")) - F.col("ts")
    late = log.where(F.col("ts").isNotNull()).select(lateness.alias("lateness")).where(
        F.col("lateness") >= F.lit(HOUR_MS)
    )
    return late.groupBy(F.floor(F.col("lateness") / F.lit(HOUR_MS)).cast("bigint").alias("late_hours")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def listening_time_by_user(log: DataFrame) -> DataFrame:
    """Per known listener: song plays and the summed length of their records."""
    plays = distinct_records(log, ["userId", "page", "length"]).where(_known_user() & (F.col("page") == F.lit(SONG_PAGE)))
    return plays.groupBy(F.col("userId").alias("user_id")).agg(
        F.count(F.lit(1)).alias("plays"), F.coalesce(F.sum("length"), F.lit(0.0)).alias("listening_seconds")
    )


def session_summary(log: DataFrame) -> DataFrame:
    """Per sessionId: listener, first and last ts, duration, records and song plays."""
    rows = distinct_records(log, ["sessionId", "userId", "ts", "page"]).where(F.col("ts").isNotNull())
    per = rows.groupBy("sessionId").agg(
        F.min(_user_or_null()).alias("user_id"),
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("page") == F.lit(SONG_PAGE)).alias("plays"),
    )
    return per.select(
        "sessionId", "user_id", "start_ts", "end_ts", (F.col("end_ts") - F.col("start_ts")).alias("duration_ms"),
        "events", "plays",
    )


def approx_session_length_quantiles(log: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Session duration quantiles with rank error at most ``1/accuracy``."""
    durations = session_summary(log)
    est = durations.agg(
        F.percentile_approx("duration_ms", list(quantiles), accuracy).alias("v")
    )
    pairs = est.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("q"), F.col("v"))).alias("x")
    )
    return pairs.select(F.col("x.q").cast("double").alias("q"), F.col("x.v").cast("double").alias("duration_ms"))


def sessionize_by_gap(log: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Sessions derived from activity alone: a listener's records split where more than
    ``gap_ms`` passes without a record."""
    rows = distinct_records(log, ["userId", "ts", "sessionId"]).where(F.col("ts").isNotNull() & _known_user())
    sessions = gap_sessions(rows, "userId", "ts", gap_ms, distinct_col="sessionId")
    return sessions.select(
        F.col("userId").alias("user_id"), "session_no", "start_ts", "end_ts", "events",
        F.col("distinct_values").alias("source_sessions"),
    )


def skip_rate_by_song(log: DataFrame, window_ms: int = SKIP_WINDOW_MS) -> DataFrame:
    """Per reported song and artist: plays, plays followed within ``window_ms`` by the
    session's next record, and their share."""
    rows = distinct_records(log, ["sessionId", *SKIP_ORDER]).where(F.col("ts").isNotNull())
    seq = followed_within(rows, "sessionId", SKIP_ORDER, window_ms)
    plays = seq.where(F.col("page") == F.lit(SONG_PAGE))
    per_song = plays.groupBy("song", "artist").agg(
        F.count(F.lit(1)).alias("plays"), F.count_if("followed").alias("skips")
    )
    return per_song.withColumn("skip_rate", F.col("skips") / F.col("plays"))


def skip_rate_by_user(log: DataFrame, window_ms: int = SKIP_WINDOW_MS) -> DataFrame:
    """Per known listener: share of their song plays skipped (see skip_rate_by_song)."""
    rows = distinct_records(log, ["sessionId", *SKIP_ORDER, "userId"]).where(F.col("ts").isNotNull())
    seq = followed_within(rows, "sessionId", SKIP_ORDER, window_ms)
    plays = seq.where((F.col("page") == F.lit(SONG_PAGE)) & _known_user())
    return plays.groupBy(F.col("userId").alias("user_id")).agg(
        F.avg(F.when(F.col("followed"), 1.0).otherwise(0.0)).alias("skip_share")
    )


def _level_runs(log: DataFrame) -> DataFrame:
    """Each known listener's unbroken runs of records on one level."""
    columns = ["userId", "ts", "sessionId", "itemInSession", "level", "page"]
    rows = distinct_records(log, columns).where(F.col("ts").isNotNull() & _known_user())
    return value_runs(
        rows, "userId", ["ts", "sessionId", "itemInSession", "level"], "level", F.col("page") == F.lit(SONG_PAGE),
    )


def level_transitions(log: DataFrame) -> DataFrame:
    """Changes of level between a listener's consecutive records: free_to_paid and
    paid_to_free, with how many listeners made each."""
    following = F.lead("level").over(Window.partitionBy("userId").orderBy("run_no"))
    kind = (
        F.when((F.col("level") == "free") & (F.col("next_level") == "paid"), F.lit("free_to_paid"))
        .when((F.col("level") == "paid") & (F.col("next_level") == "free"), F.lit("paid_to_free"))
    )
    pairs = _level_runs(log).withColumn("next_level", following).select(kind.alias("transition"), "userId")
    return pairs.where(F.col("transition").isNotNull()).groupBy("transition").agg(
        F.count(F.lit(1)).alias("transitions"), F.countDistinct("userId").alias("users")
    )


def user_level_history(log: DataFrame) -> DataFrame:
    """Per known listener, one row for each unbroken period on a level: user_id, period_no,
    level, valid_from, valid_to (the next period's start, null for the last) and plays."""
    return _level_runs(log).select(
        F.col("userId").alias("user_id"), F.col("run_no").alias("period_no"), "level",
        F.col("start_ts").alias("valid_from"), F.col("next_start_ts").alias("valid_to"), F.col("counted").alias("plays"),
    )


def churned_users(log: DataFrame) -> DataFrame:
    """Listeners who confirmed a cancellation: when, at which level, and songs played before."""
    rows = distinct_records(log, ["userId", "ts", "level", "page"]).where(_known_user())
    churn = (
        rows.where((F.col("page") == F.lit(CHURN_PAGE)) & F.col("ts").isNotNull())
        .groupBy("userId")
        .agg(F.min(F.struct("ts", "level")).alias("first"))
        .select("userId", F.col("first.ts").alias("churn_ts"), F.col("first.level").alias("level"))
    )
    plays = rows.where(F.col("page") == F.lit(SONG_PAGE)).select("userId", "ts")
    before = (
        plays.join(churn.select("userId", "churn_ts"), "userId")
        .where(F.col("ts") < F.col("churn_ts"))
        .groupBy("userId")
        .agg(F.count(F.lit(1)).alias("plays_before"))
    )
    out = churn.join(before, "userId", "left")
    return out.select(
        F.col("userId").alias("user_id"), "churn_ts", "level",
        F.coalesce("plays_before", F.lit(0)).cast("bigint").alias("plays_before"),
    )


def registration_cohort_retention(log: DataFrame) -> DataFrame:
    """Per registration week and activity week: active listeners and the cohort's size."""
    rows = log.where(_known_user())
    cohorts = (
        rows.where(F.col("registration").isNotNull())
        .groupBy("userId")
        .agg(F.min("registration").alias("registration"))
        .select("userId", week_start(F.col("registration").cast("bigint")).alias("cohort_week"))
    )
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = rows.where(F.col("ts").isNotNull()).select("userId", week_start("ts").alias("activity_week")).distinct()
    pairs = active.join(cohorts, "userId")
    counts = pairs.groupBy("cohort_week", "activity_week").agg(F.count(F.lit(1)).alias("users"))
    return counts.join(sizes, "cohort_week").select("cohort_week", "activity_week", "users", "cohort_size")


def peak_concurrent_sessions(log: DataFrame) -> DataFrame:
    """Per UTC date: the most sessions open at one instant (sessions from session_summary)."""
    peaks = peak_overlap_per_day(session_summary(log), "start_ts", "end_ts")
    return peaks.select("day", F.col("peak").alias("peak_sessions"))


def churn_features_window(log: DataFrame) -> DataFrame:
    """Records usable as churn evidence: known listeners, no cancellation pages, and for
    churned listeners only records before their churn time."""
    rows = log.where(_known_user())
    churn = churned_users(log).select(F.col("user_id").alias("userId"), "churn_ts")
    usable = rows.where(~F.col("page").isin(*CANCEL_PAGES) | F.col("page").isNull())
    joined = usable.join(churn, "userId", "left")
    return joined.where(F.col("churn_ts").isNull() | (F.col("ts") < F.col("churn_ts"))).drop("churn_ts")
