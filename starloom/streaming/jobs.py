"""Streaming versions of the load and the live reports.

Every job reads a landing folder as a file stream, keeps its progress in a checkpoint and
writes through :class:`~starloom.streaming.batches.BatchStore`, so stopping and rerunning
it (with the same checkpoint and output folders) neither skips nor repeats input.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.time import epoch_millis_to_timestamp, hour_start
from starloom.operators.dedupe import narrow_records
from starloom.operators.sequence import joined_sessions, session_pieces
from starloom.plans import star
from starloom.plans.loads import load_staging_events
from starloom.sources.staging import stage_table
from starloom.specs import STAGING_EVENTS, STAGING_SONGS
from starloom.streaming.batches import BATCH_COL, BatchStore, latest_per_key, run_batches

SONG_PAGE = "NextSong"


@dataclass
class StreamPaths:
    """Where a streaming job keeps its checkpoint and its outputs."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def output(self, name: str) -> str:
        return f"{self.root}/{name}"


def stream_staging_events(spark: SparkSession, lines: DataFrame, paths: StreamPaths) -> DataFrame:
    """Raw log lines (``src_file``, ``line_no``, ``line``) arriving as files, loaded into
    staging rows batch by batch; rejected lines go to a quarantine store.

    Returns the staging rows accumulated so far.
    """
    probe = load_staging_events(lines.sparkSession.createDataFrame([], lines.schema))
    good = BatchStore(spark, paths.output("staging_events_table"), probe.accepted().schema)
    bad = BatchStore(spark, paths.output("quarantine"), probe.rejected().schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        staged = load_staging_events(batch).stored()
        good.write(staged.accepted(good.next_id(batch_id)), batch_id, STAGING_EVENTS.generated_key)
        bad.write(staged.rejected(), batch_id)

    run_batches(lines, handle, paths.checkpoint)
    return good.read().drop(BATCH_COL)


def stream_songplays(spark: SparkSession, log: DataFrame, catalog: DataFrame, paths: StreamPaths) -> DataFrame:
    """Parsed log records arriving as files, staged and matched against a catalogue fixed
    for the run; facts appended once per record. Returns the facts so far."""
    staged_songs = stage_table(catalog, STAGING_SONGS).accepted()
    catalogue = star.song_catalogue(star.build_songs(staged_songs), star.build_artists(staged_songs))
    catalogue = catalogue.checkpoint(eager=True)
    probe_events = stage_table(spark.createDataFrame([], log.schema), STAGING_EVENTS, ("src_file",))
    facts_schema = star.build_songplays(probe_events.accepted(), catalogue).schema
    facts = BatchStore(spark, paths.output("songplays"), facts_schema)
    bad = BatchStore(spark, paths.output("quarantine"), probe_events.rejected().schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        staged = stage_table(batch, STAGING_EVENTS, ("src_file",))
        plays = star.build_songplays(staged.accepted(), catalogue, id_offset=facts.next_id(batch_id))
        facts.write(plays, batch_id, "songplay_id")
        bad.write(staged.rejected(), batch_id)
        batch.unpersist()

    run_batches(log, handle, paths.checkpoint)
    return facts.read().drop(BATCH_COL)


def _update_stream(spark: SparkSession, aggregated: DataFrame, keys: list[str], paths: StreamPaths, name: str) -> DataFrame:
    store = BatchStore(spark, paths.output(name), aggregated.schema)
    run_batches(aggregated, lambda df, batch_id: store.write(df, batch_id), paths.checkpoint, output_mode="update")
    return latest_per_key(store, keys)


def stream_plays_per_minute(spark: SparkSession, log: DataFrame, paths: StreamPaths) -> DataFrame:
    """Song-play records per one-minute event-time window. No watermark: a late record
    still updates its own window (the state holds one counter per minute)."""
    plays = log.where((F.col("page") == F.lit(SONG_PAGE)) & F.col("ts").isNotNull()).select(
        epoch_millis_to_timestamp("ts").alias("event_time")
    )
    counts = plays.groupBy(F.window("event_time", "1 minute").alias("w")).agg(F.count(F.lit(1)).alias("plays"))
    counts = counts.select(F.col("w.start").alias("window_start"), "plays")
    return _update_stream(spark, counts, ["window_start"], paths, "plays_per_minute")


def stream_hourly_active_users(spark: SparkSession, log: DataFrame, paths: StreamPaths) -> DataFrame:
    """Distinct known listeners and records per event-time hour. The stream keeps one
    counter per (hour, listener), so distinct counts stay exact whatever arrives late."""
    rows = log.where(F.col("ts").isNotNull()).select(
        hour_start("ts").alias("hour_start"),
        F.when(F.col("userId").isNotNull() & (F.col("userId") != ""), F.col("userId")).alias("listener"),
    )
    per_listener = rows.groupBy("hour_start", "listener").agg(F.count(F.lit(1)).alias("events"))
    latest = _update_stream(spark, per_listener, ["hour_start", "listener"], paths, "hour_listener")
    return latest.groupBy("hour_start").agg(
        F.count("listener").alias("active_users"), F.sum("events").cast("bigint").alias("events")
    )


def _record_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c != "src_file"]


def _seen_records(records: DataFrame, *values: Column) -> DataFrame:
    """One aggregate per distinct record (all columns but ``src_file``), kept in the streaming state
    store: the given values, and the first and last batch times it was seen (the batch time is fixed
    per micro-batch, also when a batch is rerun).

    Records are shuffled before they are grouped. A task then holds one shuffle partition, however
    large the files are that it reads, and few records arrive twice."""
    cols = _record_columns(records)
    partitions = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = records.repartition(partitions, *cols).withColumn("_seen_at", F.current_timestamp())
    return dealt.groupBy(*cols).agg(*values, F.min("_seen_at").alias("_first_seen"), F.max("_seen_at").alias("_last_seen"))


def _fresh(batch: DataFrame) -> DataFrame:
    """Records of a batch that no earlier batch delivered."""
    return batch.where(F.col("_first_seen") == F.col("_last_seen"))


def stream_dedup_events(spark: SparkSession, log: DataFrame, paths: StreamPaths) -> DataFrame:
    """Each log record passed on once, with the file it first arrived in, files being read
    in ascending name order.

    A record that arrives for the first time is passed on; a repeat only updates the state.
    Each batch reads no earlier output.
    """
    cols = _record_columns(log)
    out = BatchStore(spark, paths.output("records"), log.select("src_file", *cols).schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        out.write(_fresh(batch).select("src_file", *cols), batch_id)

    run_batches(_seen_records(log, F.min("src_file").alias("src_file")), handle, paths.checkpoint, output_mode="update")
    return out.read().drop(BATCH_COL).select(*log.columns)


def stream_session_windows(
    spark: SparkSession, log: DataFrame, paths: StreamPaths, gap_ms: int = 1_800_000
) -> DataFrame:
    """Per known listener, sessions closed after ``gap_ms`` without a record, kept exact
    under repeats and any arrival order.

    Each batch stores its new distinct records summed up into pieces of sessions, and reads no
    earlier output. Pieces are joined into sessions when the result is read.
    """
    known = log.where(F.col("userId").isNotNull() & (F.col("userId") != "") & F.col("ts").isNotNull())
    probe = session_pieces(spark.createDataFrame([], log.schema), "userId", "ts", gap_ms)
    pieces = BatchStore(spark, paths.output("session_pieces"), probe.schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        pieces.write(session_pieces(_fresh(batch), "userId", "ts", gap_ms), batch_id)

    run_batches(_seen_records(narrow_records(known, ["userId", "ts"])), handle, paths.checkpoint, output_mode="update")
    current = joined_sessions(pieces.read(), "userId", gap_ms)
    return current.select(F.col("userId").alias("user_id"), "start_ts", "end_ts", "events")
