"""Edges of loading, sampling, forecasting and graph labels."""

import shutil

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from starloom.operators.graph import connected_components
from starloom.operators.sketches import sample_rows
from starloom.plans import jobs
from starloom.plans.listeners import traffic_forecast
from starloom.plans.warehouse import write_distributed
from starloom.specs import SONGPLAYS


def test_long_chain_is_one_component(spark):
    edges = spark.range(300).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    labels = connected_components(spark.range(302), edges)
    assert {r.component: r["count"] for r in labels.groupBy("component").count().collect()} == {0: 301, 301: 1}


def test_steady_traffic_is_forecast_as_it_is(spark):
    plays = spark.range(24 * 7 * 10).select((1_765_000_000_000 + (F.col("id") / 10).cast("long") * 3_600_000).alias("start_time"))
    assert {r.forecast_plays for r in traffic_forecast(plays).collect()} == {10.0}


def test_forecast_reads_times_in_seconds(spark):
    plays = spark.range(24 * 7 * 10).select((1_765_000_000_000 + (F.col("id") / 10).cast("long") * 3_600_000).alias("start_time"))
    wrong_clock = spark.range(1).select(F.lit(1_765_100_000).cast("long").alias("start_time"))
    assert all(10.0 <= r.forecast_plays <= 11.0 for r in traffic_forecast(plays.unionByName(wrong_clock)).collect())


def test_sample_ignores_layout_and_generated_ids(spark):
    rows = spark.range(2000).select((F.col("id") % 700).alias("v"))
    one = rows.repartition(3).withColumn("made", F.monotonically_increasing_id())
    two = rows.repartition(7, "v").withColumn("made", F.monotonically_increasing_id() + 5)
    kept = [sorted(r.v for r in sample_rows(x, 0.2, 1, ("made",)).collect()) for x in (one, two)]
    assert kept[0] == kept[1] and 300 < len(kept[0]) < 500


def test_rows_without_key_are_spread(spark):
    rows = spark.range(400).select(F.when(F.col("id") % 2 == 0, F.col("id")).alias("start_time"), "id")
    at = write_distributed(rows, SONGPLAYS, 8).withColumn("task", F.spark_partition_id()).collect()
    plain = rows.repartition(8, "start_time").withColumn("task", F.spark_partition_id()).where("start_time IS NOT NULL")
    assert len({r.task for r in at if r.start_time is None}) > 4
    assert {(r.id, r.task) for r in at if r.start_time is not None} == {(r.id, r.task) for r in plain.collect()}


@pytest.mark.parametrize("name", ["stream_plays_per_minute"])
def test_stream_reads_folders_like_files(spark, tmp_path, name):
    source = data_dir("sf0.001")
    for table in ("listen_log", "song_catalog"):
        shutil.copy(f"{source}/{table}.parquet", tmp_path / f"{table}_file.parquet")
        spark.read.parquet(str(tmp_path / f"{table}_file.parquet")).repartition(4).write.parquet(
            str(tmp_path / f"{table}.parquet")
        )
    job = getattr(jobs, name)
    rows = [sorted(map(tuple, job(spark, folder).collect())) for folder in (source, str(tmp_path))]
    assert rows[0] == rows[1] and rows[0]
