"""Runnable jobs: each takes a session and the folder holding the input tables and returns
the result as a DataFrame. Jobs whose purpose includes storing a table write it to a new
database under the session's shared folder and return the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.time import epoch_to_timestamp
from starloom.operators import quality
from starloom.operators.sketches import heavy_hitters, sample_rows
from starloom.plans import activity, analytics, behaviour, catalogue, listeners, loads, refresh, star, upkeep
from starloom.plans.inputs import Inputs
from starloom.plans.warehouse import append_quarantine, append_rows, create_tables, qualified
from starloom.session import new_database, new_run_dir
from starloom.sources.staging import Staged, stage_table
from starloom.streaming import batches
from starloom.streaming import jobs as streams
from starloom.specs import (
    ARTISTS,
    DECLARED_EVENT_SMALLINTS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    TIME,
    USERS,
    TableSpec,
)

#: Log files that one batch of an incremental refresh takes, however many are waiting.
LOG_FILES_PER_BATCH = 1000


def store(spark: SparkSession, df: DataFrame, spec: TableSpec, purpose: str) -> DataFrame:
    """Write ``df`` as a new table in the spec's layout and return the stored table."""
    db = new_database(spark, purpose)
    create_tables(spark, db, [spec])
    append_rows(df, db, spec)
    return spark.table(qualified(db, spec))


def store_staged(spark: SparkSession, staged: Staged, purpose: str) -> DataFrame:
    """Write accepted rows to the staging table and rejected rows to its quarantine table."""
    db = new_database(spark, purpose)
    create_tables(spark, db, [staged.spec])
    append_rows(staged.accepted(), db, staged.spec)
    append_quarantine(staged.rejected(), db, f"{staged.spec.name}_quarantine")
    return spark.table(qualified(db, staged.spec))


# Staging ---------------------------------------------------------------------------------


def stage_listen_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, validated log records as staging_events_table rows; rule breakers quarantined."""
    return store_staged(spark, Inputs(spark, data_dir).staging_events, "stage_listen_log")


def stage_song_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, validated catalogue records as staging_songs_table rows; rule breakers quarantined."""
    return store_staged(spark, Inputs(spark, data_dir).staging_songs, "stage_song_catalog")


# Star schema -----------------------------------------------------------------------------


def build_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """users: the alphabetically first staged record of each listener, stored sorted."""
    return store(spark, Inputs(spark, data_dir).users, USERS, "build_users")


def build_users_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """users from each listener's most recent record (current subscription level)."""
    return star.build_users(Inputs(spark, data_dir).staged_events, pick="latest")


def build_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """songs: the first staged catalogue record of each song, stored sorted."""
    return store(spark, Inputs(spark, data_dir).songs, SONGS, "build_songs")


def build_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """artists: the first staged catalogue record of each artist, stored sorted."""
    return store(spark, Inputs(spark, data_dir).artists, ARTISTS, "build_artists")


def build_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """time: one row per staged record with a timestamp, stored bucketed by start_time."""
    return store(spark, star.build_time(Inputs(spark, data_dir).staged_events), TIME, "build_time")


def build_time_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """time with one row per distinct second."""
    return star.build_time(Inputs(spark, data_dir).staged_events, distinct=True)


def song_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lookup log records are matched against: songs joined to artists."""
    return Inputs(spark, data_dir).catalogue


def build_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """songplays: staged records matched to the catalogue, stored bucketed by start_time."""
    return store(spark, Inputs(spark, data_dir).songplays, SONGPLAYS, "build_songplays")


def build_songplays_song_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """songplays from song-play records (page 'NextSong') only."""
    d = Inputs(spark, data_dir)
    return star.build_songplays(d.song_page_staging.accepted(), d.catalogue, page=star.SONG_PAGE)


# Analytics over the star schema ----------------------------------------------------------


def top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most played songs."""
    d = Inputs(spark, data_dir)
    return analytics.top_songs(d.songplays, d.songs, k=10)


def top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most played artists."""
    d = Inputs(spark, data_dir)
    return analytics.top_artists(d.songplays, d.artists, k=10)


def traffic_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and listeners per hour of day."""
    return analytics.traffic_by_hour(Inputs(spark, data_dir).songplays)


def weekday_hour_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and listeners per weekday and hour."""
    return analytics.weekday_hour_traffic(Inputs(spark, data_dir).songplays)


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays, sessions and songs per known listener with level and gender."""
    d = Inputs(spark, data_dir)
    return analytics.user_activity(d.songplays, d.users)


def plays_by_level_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per subscription level and release decade."""
    d = Inputs(spark, data_dir)
    return analytics.plays_by_level_decade(d.songplays, d.songs)


def star_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact with every dimension attribute."""
    d = Inputs(spark, data_dir)
    return analytics.star_view(d.match_candidates, d.users, d.songs, d.artists)


def top_songs_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most played songs of each day."""
    return analytics.top_songs_per_day(Inputs(spark, data_dir).songplays, k=3)


def plays_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per day with month, year and total subtotals."""
    return analytics.plays_rollup(Inputs(spark, data_dir).songplays)


def plays_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and listeners per US state code."""
    return analytics.plays_by_state(Inputs(spark, data_dir).songplays)


def artist_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays, listeners and paying listeners per artist."""
    d = Inputs(spark, data_dir)
    return analytics.artist_reach(d.songplays, d.artists)


def similar_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five most co-played songs per song."""
    return analytics.similar_songs(Inputs(spark, data_dir).songplays, k=5)


def approx_top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs with at least 1% of plays, counted within 0.1% of all plays in one pass."""
    hitters = heavy_hitters(Inputs(spark, data_dir).songplays, "song_id", support=0.01, error=0.001)
    return hitters.select("song_id", F.col("approx_count").cast("bigint").alias("approx_plays"))


def sample_plays(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """A reproducible 1% sample of songplays."""
    return sample_rows(Inputs(spark, data_dir).songplays, 0.01, seed, generated=("songplay_id",))


# Raw JSON loads ----------------------------------------------------------------------------


def load_staging_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw log lines parsed with the declared schema into staging_events_table."""
    staged = loads.load_staging_events(Inputs(spark, data_dir).table("log_lines"))
    return store_staged(spark, staged.stored(), "load_staging_events")


def load_staging_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw song documents parsed with the declared schema into staging_songs_table."""
    staged = loads.load_staging_songs(Inputs(spark, data_dir).table("song_files"))
    return store_staged(spark, staged.stored(), "load_staging_songs")


def load_events_by_jsonpaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw log lines staged by the configured JSON path of each column."""
    d = Inputs(spark, data_dir)
    staged = loads.load_events_by_jsonpaths(d.table("log_lines"), loads.jsonpaths_of(d.table("log_jsonpaths")))
    return store_staged(spark, staged.stored(), "load_events_by_jsonpaths")


def load_events_literal_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw log lines staged as a case-sensitive mapping onto lower-cased names would."""
    staged = loads.load_staging_events(Inputs(spark, data_dir).table("log_lines"), key_case="lower")
    return store_staged(spark, staged.stored(), "load_events_literal_keys")


def load_audit_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines read, accepted and rejected per raw log file."""
    return loads.load_audit_by_file(loads.load_staging_events(Inputs(spark, data_dir).table("log_lines")))


def rejection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejections per input table and reason across parsed and raw inputs."""
    d = Inputs(spark, data_dir)
    return loads.rejection_report(
        {
            "listen_log": d.staging_events,
            "song_catalog": d.staging_songs,
            "log_lines": loads.load_staging_events(d.table("log_lines")),
            "song_files": loads.load_staging_songs(d.table("song_files")),
        }
    )


def json_key_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key spellings used by raw log lines and the column each maps to."""
    return loads.json_key_variants(Inputs(spark, data_dir).table("log_lines"))


# Pipelines ---------------------------------------------------------------------------------


def load_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw log lines, then raw song files, appended to staging; loaded and rejected counts."""
    d = Inputs(spark, data_dir)
    db = new_database(spark, "load_staging")
    return refresh.load_staging(spark, db, d.table("log_lines"), d.table("song_files"))


def populate_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging from the parsed inputs, then the five star tables; rows added per table."""
    d = Inputs(spark, data_dir)
    db = new_database(spark, "populate_star")
    refresh.stage_parsed(spark, db, d.listen_log, d.song_catalog)
    return refresh.populate_star(spark, db)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset, load raw inputs, populate; final row counts of all seven tables."""
    d = Inputs(spark, data_dir)
    db = new_database(spark, "full_refresh")
    return refresh.full_refresh(spark, db, d.table("log_lines"), d.table("song_files"))


def full_refresh_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row that a full refresh leaves in the seven tables, as text."""
    d = Inputs(spark, data_dir)
    db = new_database(spark, "full_refresh_contents")
    refresh.full_refresh(spark, db, d.table("log_lines"), d.table("song_files"))
    return refresh.stored_contents(spark, db)


def incremental_refresh(spark: SparkSession, data_dir: str, files_per_batch: int = LOG_FILES_PER_BATCH) -> DataFrame:
    """Log files processed in batches until none is new; final star row counts."""
    d = Inputs(spark, data_dir)
    db = new_database(spark, "incremental_refresh")
    while refresh.incremental_refresh(spark, db, d.listen_log, d.song_catalog, files_per_batch):
        pass
    return refresh.incremental_counts(spark, db)


def _stored_star(spark: SparkSession, d: Inputs, purpose: str) -> str:
    """A new database with staging and star tables loaded from the parsed inputs."""
    db = new_database(spark, purpose)
    refresh.stage_parsed(spark, db, d.listen_log, d.song_catalog)
    refresh.populate_star(spark, db)
    return db


def catalogue_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song files that arrive after the plays taken into the stored tables; rows changed per table."""
    d = Inputs(spark, data_dir)
    db = new_database(spark, "catalogue_update")
    refresh.stage_parsed(spark, db, d.listen_log, d.song_catalog)
    refresh.append_staged(spark, db, loads.load_staging_events(d.table("log_lines")).stored())
    refresh.populate_star(spark, db)
    return upkeep.update_catalogue(spark, db, d.table("song_files"))


def erase_cancelled_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of listeners who cancelled erased from the stored tables; rows removed per table."""
    d = Inputs(spark, data_dir)
    db = _stored_star(spark, d, "erase_cancelled_listeners")
    return upkeep.erase_listeners(spark, db, activity.churned_users(d.listen_log))


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each staging and star table as built from the parsed inputs."""
    d = Inputs(spark, data_dir)
    tables = {
        "staging_events_table": d.staged_events,
        "staging_songs_table": d.staged_songs,
        "users": d.users,
        "songs": d.songs,
        "artists": d.artists,
        "time": star.build_time(d.staged_events),
        "songplays": d.songplays,
    }
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
             for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Checks ------------------------------------------------------------------------------------


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls in the catalogue columns the song staging table requires."""
    return quality.check_not_null(Inputs(spark, data_dir).song_catalog, list(STAGING_SONGS.required))


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values breaking the declared staging types, per table, column and rule."""
    d = Inputs(spark, data_dir)
    return quality.check_domains(
        {
            "listen_log": (d.listen_log, quality.domain_rules(STAGING_EVENTS, DECLARED_EVENT_SMALLINTS)),
            "song_catalog": (d.song_catalog, quality.domain_rules(STAGING_SONGS)),
        }
    )


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null or repeated primary-key values in the built star tables."""
    d = Inputs(spark, data_dir)
    return quality.check_primary_key(
        {
            "users": (d.users, F.col("user_id").cast("string")),
            "songs": (d.songs, F.col("song_id")),
            "artists": (d.artists, F.col("artist_id")),
            "time": (star.build_time(d.staged_events), F.col("start_time").cast("string")),
            "songplays": (d.songplays, F.col("songplay_id").cast("string")),
        }
    )


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact keys of songplays with no row in the dimension they reference."""
    d = Inputs(spark, data_dir)
    facts = d.songplays
    time_dim = star.build_time(d.staged_events)
    start = epoch_to_timestamp("start_time").cast("string")
    return quality.check_foreign_key(
        {
            "user_id": (facts, F.col("user_id").cast("string"), d.users, F.col("user_id").cast("string")),
            "song_id": (facts, F.col("song_id"), d.songs, F.col("song_id")),
            "artist_id": (facts, F.col("artist_id"), d.artists, F.col("artist_id")),
            "start_time": (facts, start, time_dim, F.col("start_time").cast("string")),
        }
    )


# Activity-log analyses ---------------------------------------------------------------------


def events_with_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log records with their event time as a millisecond timestamp."""
    return activity.events_with_timestamps(Inputs(spark, data_dir).listen_log)


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct known listeners and records per day."""
    return activity.daily_active_users(Inputs(spark, data_dir).listen_log)


def approx_daily_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct known listeners per day, estimated."""
    return activity.approx_daily_listeners(Inputs(spark, data_dir).listen_log)


def page_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and listeners per page and auth state."""
    return activity.page_event_counts(Inputs(spark, data_dir).listen_log)


def error_rate_by_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, errors and error share per page."""
    return activity.error_rate_by_page(Inputs(spark, data_dir).listen_log)


def user_agent_platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and listeners per client platform."""
    return activity.user_agent_platforms(Inputs(spark, data_dir).listen_log)


def duplicate_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records delivered more than once."""
    return activity.duplicate_log_records(Inputs(spark, data_dir).listen_log)


def dedupe_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each log record once, with its earliest file."""
    return activity.dedupe_log_records(Inputs(spark, data_dir).listen_log)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per whole hour of delivery lateness."""
    return activity.late_arrivals(Inputs(spark, data_dir).listen_log)


def listening_time_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song plays and summed lengths per listener."""
    return activity.listening_time_by_user(Inputs(spark, data_dir).listen_log)


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listener, span, records and plays per session."""
    return activity.session_summary(Inputs(spark, data_dir).listen_log)


def approx_session_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of session duration."""
    return activity.approx_session_length_quantiles(Inputs(spark, data_dir).listen_log)


def sessionize_by_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions from 30-minute gaps in each listener's activity."""
    return activity.sessionize_by_gap(Inputs(spark, data_dir).listen_log)


def skip_rate_by_song(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays, skips and skip share per reported song."""
    return activity.skip_rate_by_song(Inputs(spark, data_dir).listen_log)


def skip_rate_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each listener's song plays followed within 30 seconds by the next record."""
    return activity.skip_rate_by_user(Inputs(spark, data_dir).listen_log)


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listener's unbroken periods on a subscription level."""
    return activity.user_level_history(Inputs(spark, data_dir).listen_log)


def level_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upgrades and downgrades between consecutive records."""
    return activity.level_transitions(Inputs(spark, data_dir).listen_log)


def churned_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listeners who cancelled, when, at which level, after how many plays."""
    return activity.churned_users(Inputs(spark, data_dir).listen_log)


def registration_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly activity of each registration-week cohort."""
    return activity.registration_cohort_retention(Inputs(spark, data_dir).listen_log)


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most sessions open at one instant, per day."""
    return activity.peak_concurrent_sessions(Inputs(spark, data_dir).listen_log)


def conversion_funnels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions that reach each step towards upgrading, downgrading, registering or cancelling."""
    return behaviour.conversion_funnels(Inputs(spark, data_dir).listen_log)


def rolling_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listeners of the day, week and four weeks up to each date, from stored daily summaries."""
    folder = new_run_dir(spark, "daily_audience")
    behaviour.add_audience(Inputs(spark, data_dir).listen_log, folder)
    return behaviour.rolling_listeners(spark, folder)


def cancellation_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of free and paid starters who stay longer than each number of days."""
    return behaviour.cancellation_survival(Inputs(spark, data_dir).listen_log)


def unusual_traffic_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours with far more or fewer records than usual for their weekday and time of day."""
    return behaviour.unusual_traffic_hours(Inputs(spark, data_dir).listen_log)


def song_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays, thumbs and playlist additions per reported song."""
    return behaviour.song_feedback(Inputs(spark, data_dir).listen_log)


def artist_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly royalties per artist from paying listeners' plays."""
    d = Inputs(spark, data_dir)
    events = stage_table(activity.dedupe_log_records(d.listen_log), STAGING_EVENTS).accepted()
    return behaviour.artist_payouts(star.build_songplays(events, d.catalogue))


def upgrade_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page, the chance that a session on it goes on to submit an upgrade."""
    return behaviour.upgrade_paths(Inputs(spark, data_dir).listen_log)


def nearest_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five artists based nearest to each artist."""
    return behaviour.nearest_artists(Inputs(spark, data_dir).song_catalog)


# Catalogue audits --------------------------------------------------------------------------


def conflicting_song_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song ids whose catalogue records disagree."""
    return catalogue.conflicting_song_records(Inputs(spark, data_dir).song_catalog)


def artist_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists spelled more than one way, with the kept spelling."""
    d = Inputs(spark, data_dir)
    return catalogue.artist_name_variants(d.song_catalog, d.artists)


def unmatched_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song plays without a catalogue match, per reported title and artist."""
    d = Inputs(spark, data_dir)
    return catalogue.unmatched_plays(d.song_page_staging.accepted(), d.catalogue)


def suggest_catalogue_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most similar catalogue song for every play without a match."""
    d = Inputs(spark, data_dir)
    return catalogue.suggest_catalogue_matches(d.song_page_staging.accepted(), d.catalogue)


def match_mode_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches under the whole-second, rounded, exact and relaxed rules."""
    d = Inputs(spark, data_dir)
    return catalogue.match_mode_comparison(d.song_page_staging, d.staging_songs, d.songs, d.catalogue)


# Listener graphs and models ----------------------------------------------------------------


def artist_coplay_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist communities linked by three or more shared listeners."""
    return listeners.artist_coplay_components(Inputs(spark, data_dir).songplays, min_listeners=3)


def artist_listener_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of artists over the shared-listener graph."""
    return listeners.artist_listener_rank(Inputs(spark, data_dir).songplays)


def churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn probability per listener."""
    return listeners.churn_model(Inputs(spark, data_dir).listen_log)


def song_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten unheard songs per listener by collaborative filtering."""
    return listeners.song_recommendations(Inputs(spark, data_dir).songplays, k=10)


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behaviour segments of listeners."""
    return listeners.listener_segments(Inputs(spark, data_dir).listen_log)


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly plays forecast for the next week."""
    return listeners.traffic_forecast(Inputs(spark, data_dir).songplays)


# Streaming ---------------------------------------------------------------------------------


def _landed(spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """The input table, a file or a folder of files, read as a file stream."""
    schema = Inputs(spark, data_dir).table(name).schema
    # A pattern, since streams take a single file only as the match of one.
    return batches.file_stream(spark, f"{data_dir.rstrip('/')}/{name}.parque[t]", schema, files_per_batch=files_per_batch)


def _stream_paths(spark: SparkSession, purpose: str) -> streams.StreamPaths:
    return streams.StreamPaths(new_run_dir(spark, purpose))


def stream_staging_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log lines loaded into staging as their files arrive."""
    return streams.stream_staging_events(spark, _landed(spark, data_dir, "log_lines"),
                                         _stream_paths(spark, "stream_staging_events"))


def stream_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songplays appended as log records arrive."""
    return streams.stream_songplays(spark, _landed(spark, data_dir, "listen_log"),
                                    Inputs(spark, data_dir).song_catalog, _stream_paths(spark, "stream_songplays"))


def stream_plays_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song plays per event-time minute, live."""
    return streams.stream_plays_per_minute(spark, _landed(spark, data_dir, "listen_log"),
                                           _stream_paths(spark, "stream_plays_per_minute"))


def stream_hourly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listeners and records per event-time hour, live."""
    return streams.stream_hourly_active_users(spark, _landed(spark, data_dir, "listen_log"),
                                              _stream_paths(spark, "stream_hourly_active_users"))


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated log deliveries dropped on the fly."""
    return streams.stream_dedup_events(spark, _landed(spark, data_dir, "listen_log"),
                                       _stream_paths(spark, "stream_dedup_events"))


def stream_session_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-listener gap sessions, live."""
    return streams.stream_session_windows(spark, _landed(spark, data_dir, "listen_log"),
                                          _stream_paths(spark, "stream_session_windows"))
