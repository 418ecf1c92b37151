"""What large jobs move between tasks, read from their plans and steps."""

from conftest import data_dir

from starloom.plans import analytics, jobs, refresh
from starloom.plans.inputs import Inputs
from starloom.session import new_database


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_refresh_does_not_broadcast_artists(spark, monkeypatch):
    plans, write = {}, refresh._write_attempt

    def watched(df, database, spec, *rest):
        plans[spec.name] = _plan(df)
        write(df, database, spec, *rest)

    monkeypatch.setattr(refresh, "_write_attempt", watched)
    d = Inputs(spark, data_dir("sf0.001"))
    refresh.incremental_refresh(spark, new_database(spark, "moved"), d.listen_log, d.song_catalog)
    assert "SortMergeJoin [artist_id" in plans["songplays"]
    assert "BroadcastHashJoin [artist_id" not in plans["songplays"]


def test_star_view_shuffles_songplays_only_to_match_them(spark):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        plan = _plan(jobs.star_view(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set(threshold, before)
    # One join makes the catalogue and one matches the records; users are few enough to be broadcast.
    assert plan.count("SortMergeJoin") == 2 and plan.count("BroadcastHashJoin") == 1


def test_similar_songs_counts_pairs_of_numbers(spark, monkeypatch):
    types, count = [], analytics.cooccurrence_counts

    def watched(df, group_col, item_col, *rest):
        types.append(dict(df.dtypes)[item_col])
        return count(df, group_col, item_col, *rest)

    monkeypatch.setattr(analytics, "cooccurrence_counts", watched)
    rows = [(1, "b"), (1, "a"), (1, "c"), (1, "a"), (2, "b"), (2, "c"), (None, "a")]
    got = analytics.similar_songs(spark.createDataFrame(rows, "session_id bigint, song_id string"), k=1)
    assert {tuple(r) for r in got.collect()} == {("a", 1, "b", 1), ("b", 1, "c", 2), ("c", 1, "b", 2)}
    assert types == ["bigint"]


def test_match_modes_share_one_read_of_the_log(spark):
    assert "FileScan" not in _plan(jobs.match_mode_comparison(spark, data_dir("sf0.001")))
