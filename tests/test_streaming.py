"""Streaming jobs resumed midway equal their batch counterparts."""

from __future__ import annotations

import os
import tempfile
import time

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import data_dir, rows_of_spark
from starloom.functions.time import epoch_millis_to_timestamp, hour_start
from starloom.plans import activity, jobs
from starloom.plans.inputs import Inputs
from starloom.streaming import jobs as streams
from starloom.streaming.batches import file_stream

FOLDER = "sf0.01"
PARTS = 4


def _land(table: str, landing: str, parts: int, upto: int) -> None:
    """Write the first ``upto`` of ``parts`` src_file-ordered slices of a table into a
    landing folder, oldest first, as a producer delivering files would."""
    data = pq.read_table(os.path.join(data_dir(FOLDER), f"{table}.parquet"))
    files = sorted(set(data.column("src_file").to_pylist()))
    size = -(-len(files) // parts)
    base = time.time() - 1000
    for i in range(upto):
        path = os.path.join(landing, f"part-{i:03d}.parquet")
        if os.path.exists(path):
            continue
        chosen = files[i * size:(i + 1) * size]
        pq.write_table(data.filter(pc.is_in(data.column("src_file"), value_set=pa.array(chosen))), path)
        os.utime(path, (base + i, base + i))


def _run_twice(spark, table, run):
    """Run a stream over half the files, then resume it over all of them."""
    landing = tempfile.mkdtemp(prefix="landing-")
    paths = streams.StreamPaths(tempfile.mkdtemp(prefix="stream-"))
    schema = Inputs(spark, data_dir(FOLDER)).table(table).schema
    _land(table, landing, PARTS, PARTS // 2)
    run(file_stream(spark, landing, schema, files_per_batch=1), paths)
    _land(table, landing, PARTS, PARTS)
    return run(file_stream(spark, landing, schema, files_per_batch=1), paths)


def _same(a, b, cols):
    assert rows_of_spark(a, cols) == rows_of_spark(b, cols)


def test_stream_dedup_events(spark):
    out = _run_twice(spark, "listen_log", lambda s, p: streams.stream_dedup_events(spark, s, p))
    want = jobs.dedupe_log_records(spark, data_dir(FOLDER))
    _same(out, want, want.columns)


def test_stream_session_windows(spark):
    out = _run_twice(spark, "listen_log", lambda s, p: streams.stream_session_windows(spark, s, p))
    want = jobs.sessionize_by_gap(spark, data_dir(FOLDER))
    _same(out, want, ["user_id", "start_ts", "end_ts", "events"])


def test_streams_shuffle_records_before_grouping_them(spark):
    log = Inputs(spark, data_dir(FOLDER)).listen_log
    plan = streams._seen_records(log, F.min("src_file").alias("src_file"))._jdf.queryExecution().executedPlan().toString()
    above, below = plan.split("Exchange", 1)
    assert "Aggregate" in above and "Aggregate" not in below


def test_stream_plays_per_minute(spark):
    out = _run_twice(spark, "listen_log", lambda s, p: streams.stream_plays_per_minute(spark, s, p))
    log = Inputs(spark, data_dir(FOLDER)).listen_log
    want = (
        log.where((F.col("page") == "NextSong") & F.col("ts").isNotNull())
        .groupBy(epoch_millis_to_timestamp(F.floor(F.col("ts") / 60000) * 60000).alias("window_start"))
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    _same(out, want, ["window_start", "plays"])


def test_stream_hourly_active_users(spark):
    out = _run_twice(spark, "listen_log", lambda s, p: streams.stream_hourly_active_users(spark, s, p))
    log = Inputs(spark, data_dir(FOLDER)).listen_log
    known = F.when(F.col("userId") != "", F.col("userId"))
    want = (
        log.where(F.col("ts").isNotNull())
        .groupBy(hour_start("ts").alias("hour_start"))
        .agg(F.countDistinct(known).alias("active_users"), F.count(F.lit(1)).alias("events"))
    )
    _same(out, want, ["hour_start", "active_users", "events"])


def test_stream_songplays(spark):
    catalog = Inputs(spark, data_dir(FOLDER)).song_catalog
    out = _run_twice(spark, "listen_log", lambda s, p: streams.stream_songplays(spark, s, catalog, p))
    want = jobs.build_songplays(spark, data_dir(FOLDER))
    cols = [c for c in want.columns if c != "songplay_id"]
    _same(out, want, cols)
    assert out.select("songplay_id").distinct().count() == out.count()


def test_dedupe_is_idempotent(spark):
    once = activity.dedupe_log_records(Inputs(spark, data_dir(FOLDER)).listen_log)
    twice = activity.dedupe_log_records(once)
    _same(once, twice, once.columns)


@pytest.mark.parametrize("job", ["stream_dedup_events", "stream_plays_per_minute"])
def test_rerun_without_new_files_changes_nothing(spark, job):
    landing = tempfile.mkdtemp(prefix="landing-")
    paths = streams.StreamPaths(tempfile.mkdtemp(prefix="stream-"))
    schema = Inputs(spark, data_dir(FOLDER)).listen_log.schema
    _land("listen_log", landing, PARTS, PARTS)
    first = getattr(streams, job)(spark, file_stream(spark, landing, schema, files_per_batch=2), paths)
    rows = rows_of_spark(first, first.columns)
    second = getattr(streams, job)(spark, file_stream(spark, landing, schema, files_per_batch=2), paths)
    assert rows_of_spark(second, second.columns) == rows
