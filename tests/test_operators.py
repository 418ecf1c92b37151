"""General operators on small frames built here, and the shapes of the plans they make."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from starloom.functions.text import platform_of_agent, state_codes
from starloom.functions.time import epoch_millis_to_timestamp, epoch_to_timestamp, extract_weekday
from starloom.operators.dedupe import distinct_records, repeated_deliveries
from starloom.operators.graph import SharedGroups, connected_components, cooccurrence_counts, linking_pairs, pagerank
from starloom.operators.recommend import best_unknown
from starloom.operators.relational import (
    Order,
    add_surrogate_key,
    dense_index,
    drop_null_keys,
    first_per_key,
    project_rename,
    rank_within_key,
    top_k,
)
from starloom.operators.sequence import followed_within, gap_sessions, peak_overlap_per_day, value_runs
from starloom.operators.sketches import heavy_hitters
from starloom.plans import activity, jobs, listeners, star
from starloom.plans.inputs import Inputs
from starloom.plans.warehouse import create_tables, drop_tables, replicate_dimension, write_sorted
from starloom.session import new_database
from starloom.specs import SONGPLAYS, TIME, USERS


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_first_per_key_equals_rank_one(spark):
    rows = [(1, "b", None), (1, "a", "x"), (1, None, "a"), (2, None, None), (2, "c", "z"), (None, "q", "q")]
    df = spark.createDataFrame(rows, "k int, a string, b string")
    got = sorted(map(tuple, first_per_key(df, ["k"], ["a", "b"]).collect()), key=str)
    ranked = rank_within_key(df, ["k"], ["a", "b"]).where("rank = 1").drop("rank")
    assert got == sorted(map(tuple, ranked.collect()), key=str)
    assert (1, "a", "x") in got and (2, "c", "z") in got


def test_first_per_key_descending_numbers(spark):
    df = spark.createDataFrame([(1, 5, "a"), (1, None, "b"), (1, 7, "c"), (2, None, "d")], "k int, t int, v string")
    got = dict(map(tuple, first_per_key(df, ["k"], [Order("t", ascending=False), "v"]).select("k", "v").collect()))
    assert got == {1: "c", 2: "d"}


def test_first_per_key_plans_no_window(spark):
    users = star.build_users(Inputs(spark, data_dir("sf0.001")).staged_events)
    plan = _plan(users)
    assert "Window" not in plan and "Aggregate" in plan


def test_surrogate_keys_unique_without_shuffle(spark):
    df = add_surrogate_key(spark.range(0, 10000, numPartitions=7).toDF("x"), "id", 100)
    assert df.select("id").distinct().count() == 10000
    assert df.agg(F.min("id")).first()[0] == 100
    assert "Exchange" not in _plan(df)


def test_dense_index_is_dense(spark):
    df = spark.createDataFrame([(v,) for v in ["b", "a", "c", "a", None]], "v string").repartition(3)
    got = dense_index(df.where("v IS NOT NULL"), "v", "i").collect()
    assert sorted(r["i"] for r in got) == [0, 1, 2]


def test_project_and_null_keys(spark):
    df = spark.createDataFrame([(1, "a"), (None, "b")], "x int, y string")
    out = project_rename(drop_null_keys(df, ["x"]), {"key": "x", "name": "y"})
    assert out.columns == ["key", "name"] and out.count() == 1


def test_top_k_ranks(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(20)], "id int, g int")
    out = top_k(df, [F.col("g").desc(), F.col("id").asc()], 4).collect()
    assert [r["rank"] for r in out] == [1, 2, 3, 4] and [r["id"] for r in out] == [2, 5, 8, 11]


def test_time_functions(spark):
    df = spark.createDataFrame([(1546214399999,), (1546214400000,), (-1,), (None,)], "ts bigint")
    rows = df.select(
        epoch_to_timestamp("ts").alias("s"), epoch_millis_to_timestamp("ts").alias("ms"),
        extract_weekday(epoch_to_timestamp("ts")).alias("wd"),
    ).collect()
    assert rows[0]["s"] == dt.datetime(2018, 12, 30, 23, 59, 59) and rows[0]["wd"] == 0
    assert rows[0]["ms"] == dt.datetime(2018, 12, 30, 23, 59, 59, 999000)
    assert rows[1]["wd"] == 1 and rows[3]["s"] is None
    # Integer division truncates toward zero: -1 ms is still second 0.
    assert rows[2]["s"] == dt.datetime(1970, 1, 1)


def test_text_functions(spark):
    df = spark.createDataFrame(
        [("Mozilla (iPhone; like Mac OS X)", "Pezo-Touljas, NC-WA"), ("curl", "Nowhere"), ("X (Linux; Android 14)", "A, B, OR")],
        "agent string, loc string",
    )
    rows = df.select(platform_of_agent(F.col("agent")).alias("p"), state_codes(F.col("loc")).alias("s")).collect()
    assert [r["p"] for r in rows] == ["iOS", "other", "Android"]
    assert rows[0]["s"] == ["NC", "WA"] and rows[1]["s"] is None and rows[2]["s"] == ["OR"]


def test_followed_within_crosses_time_buckets(spark):
    hour = 3_600_000
    rows = [("s", 0), ("s", hour - 1), ("s", hour + 29_998), ("s", 2 * hour - 1), ("s", 2 * hour + 29_999), ("t", -1), ("t", 5),
            (None, 7), (None, 7), ("t", None)]
    df = spark.createDataFrame(rows, "k string, ts bigint")
    out = followed_within(df, "k", ["ts"], 30_000)
    assert out.columns == ["k", "ts", "followed"] and out.count() == len(rows)
    assert sorted(((r.k or "", r.ts) for r in out.where("followed").collect())) == [("", 7), ("s", hour - 1), ("t", -1)]


def test_sessions_and_skips_read_their_input_once(spark):
    d = Inputs(spark, data_dir("sf0.001"))
    for job in (activity.sessionize_by_gap, activity.skip_rate_by_song, activity.level_transitions):
        assert _plan(job(d.listen_log)).count("FileScan") == 1


def test_gap_sessions_chain_across_buckets(spark):
    minute = 60_000
    times = [0, 20 * minute, 40 * minute, 60 * minute, 80 * minute, 200 * minute]
    df = spark.createDataFrame([("u", t, i % 2) for i, t in enumerate(times)], "k string, ts bigint, s int")
    got = sorted(tuple(r) for r in gap_sessions(df, "k", "ts", 30 * minute, distinct_col="s").collect())
    assert got == [("u", 1, 0, 80 * minute, 5, 2), ("u", 2, 200 * minute, 200 * minute, 1, 1)]


def test_peak_overlap_counts_touching_intervals(spark):
    day = 86_400_000
    # Three intervals meet at instant 100: one ends there, two start there.
    rows = [(0, 100), (100, 200), (100, 150), (day - 10, 2 * day + 5)]
    got = {str(r["day"]): r["peak"] for r in peak_overlap_per_day(spark.createDataFrame(rows, "start_ts bigint, end_ts bigint")).collect()}
    assert got == {"1970-01-01": 3, "1970-01-02": 1, "1970-01-03": 1}


def test_peak_overlap_matches_every_instant(spark):
    rows = [(i * 7919 % 400_000, i * 7919 % 400_000 + i * 104_729 % 90_000) for i in range(300)]
    want = max(sum(s <= t <= e for s, e in rows) for t, _ in rows)
    got = peak_overlap_per_day(spark.createDataFrame(rows, "start_ts bigint, end_ts bigint")).collect()
    assert [r["peak"] for r in got] == [want]


def test_pairs_of_a_large_group_are_counted_in_blocks(spark):
    rows = [("big", i) for i in range(60)] + [("small", i) for i in (3, 4, 99)] + [("one", 5)]
    df = spark.createDataFrame(rows * 2, "g string, i int")
    got = Counter(map(tuple, cooccurrence_counts(df, "g", "i", block_items=7).collect()))
    want = Counter()
    for a, b in permutations(range(60), 2):
        want[a, b, 2 if {a, b} == {3, 4} else 1] += 1
    for a, b in ((3, 99), (4, 99)):
        want[a, b, 1] += 1
        want[b, a, 1] += 1
    assert got == want


def test_value_runs_cross_time_buckets(spark):
    hour = 3_600_000
    rows = [("u", 0, "a"), ("u", 5, "a"), ("u", hour, "a"), ("u", hour + 1, None), ("u", 9 * hour, None), ("u", 9 * hour + 1, "a")]
    df = spark.createDataFrame(rows, "k string, ts bigint, v string")
    got = sorted(map(tuple, value_runs(df, "k", ["ts"], "v", F.col("ts") > 0).collect()), key=lambda r: r[1])
    assert got == [("u", 1, "a", 0, hour + 1, 2), ("u", 2, None, hour + 1, 9 * hour + 1, 2), ("u", 3, "a", 9 * hour + 1, None, 1)]


def test_heavy_hitters_within_bounds_and_without_python(spark):
    df = spark.range(100_000).select(F.when(F.col("id") % 50 == 0, F.lit(-1)).otherwise(F.col("id")).alias("x"))
    top = heavy_hitters(df, "x")
    (row,) = top.collect()
    assert row["x"] == -1 and abs(row["approx_count"] - 2000) <= 100
    assert "Python" not in _plan(top) and "MapInPandas" not in _plan(top)


def test_replicated_dimension_is_broadcast(spark):
    d = Inputs(spark, data_dir("sf0.001"))
    facts = star.build_songplays(d.staged_events, star.song_catalogue(replicate_dimension(d.songs), d.artists))
    assert "BroadcastHashJoin" in _plan(facts)
    big = replicate_dimension(d.songs, max_bytes=10)
    assert big is d.songs


def test_core_jobs_run_without_python(spark):
    for name in ["build_songplays", "top_songs", "user_activity", "star_view", "sessionize_by_gap", "load_staging_events"]:
        plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan, name


def test_tables_written_in_declared_layout(spark):
    db = new_database(spark, "layout")
    create_tables(spark, db, [USERS, TIME, SONGPLAYS], buckets=4)
    desc = {r[0]: r[1] for r in spark.sql(f"DESCRIBE TABLE EXTENDED `{db}`.`songplays`").collect()}
    assert desc["Num Buckets"] == "4" and "start_time" in desc["Bucket Columns"]
    assert "level" in desc["Sort Columns"] and desc["Type"] == "EXTERNAL"
    users = write_sorted(star.build_users(Inputs(spark, data_dir("sf0.001")).staged_events), USERS)
    assert "rangepartitioning" in _plan(users).lower()
    drop_tables(spark, db, [USERS, TIME, SONGPLAYS])
    assert not spark.catalog.tableExists(f"{db}.songplays")


def _dealt_groups(spark, n_groups: int, n_items: int, seed: int):
    """Members (group, id) of small groups, and one group that holds nearly everything."""
    draw = random.Random(seed)
    rows = {(g, draw.randrange(n_items)) for g in range(n_groups) for _ in range(draw.randrange(1, 7))}
    rows |= {(n_groups, i) for i in range(n_items) if i % 9}
    return spark.createDataFrame(sorted(rows), "group bigint, id bigint")


def test_rank_over_groups_equals_rank_over_their_pairs(spark):
    members = _dealt_groups(spark, 40, 50, seed=1).unionByName(spark.createDataFrame([(99, 99)], "group bigint, id bigint"))
    pairs = cooccurrence_counts(members, "group", "id", "weight").withColumnsRenamed({"item": "src", "other_item": "dst"})
    by_pairs = {r["id"]: r["rank"] for r in pagerank(members.select("id"), pairs).collect()}
    by_groups = {r["id"]: r["rank"] for r in pagerank(members.select("id"), SharedGroups(members)).collect()}
    assert by_groups == pytest.approx(by_pairs, abs=1e-12)
    assert sum(by_groups.values()) == pytest.approx(1.0)


@pytest.mark.parametrize("hubs", [1, 64])
def test_linking_pairs_connect_what_all_pairs_connect(spark, hubs):
    members = _dealt_groups(spark, 90, 60, seed=2)
    pairs = cooccurrence_counts(members, "group", "id", "n").where("n >= 3").select(F.col("item").alias("src"), F.col("other_item").alias("dst"))
    found = linking_pairs(members, "group", "id", least=3, hubs=hubs)
    assert found.exceptAll(pairs.unionByName(pairs)).isEmpty()
    wanted, got = (Counter(map(tuple, connected_components(members.select("id"), e).collect())) for e in (pairs, found))
    assert got == wanted
    assert 1 < len({component for _, component in got}) < 60


def test_listener_of_every_artist_links_them_without_listing_pairs(spark):
    # All pairs among 30,000 artists would be 450 million.
    members = spark.range(30_000).select(F.explode(F.array(F.lit(1), F.lit(2), F.lit(3))).alias("group"), "id")
    labels = connected_components(members.select("id"), linking_pairs(members, "group", "id", least=3, hubs=4))
    assert labels.agg(F.count("id"), F.max("component")).first() == (30_000, 0)
    assert pagerank(members.select("id"), SharedGroups(members)).where("abs(rank * 30000 - 1) > 1e-6").isEmpty()


def test_segments_are_labelled_from_stored_features(spark):
    log = spark.range(600).selectExpr(
        "'log' AS src_file", "cast(id % 12 AS string) AS userId", "id % 40 AS sessionId", "id AS itemInSession", "id * id * 1000 AS ts",
        "if(id % 5 = 0, 'Thumbs Up', 'NextSong') AS page", "if(id % 12 > 6, 'paid', 'free') AS level", "'S' AS song", "'A' AS artist",
    )
    segments = listeners.listener_segments(log)
    assert "Exchange" not in _plan(segments)
    assert segments.agg(F.countDistinct("user_id"), F.count("segment"), F.sum("plays")).first() == (12, 12, 480.0)


def test_best_unknown_items_equal_all_products(spark):
    rng = np.random.default_rng(3)
    users = rng.normal(size=(60, 4)).astype("float32")
    items = (rng.normal(size=(700, 4)) * rng.exponential(size=(700, 1))).astype("float32")
    known = {(int(u), int(i)) for u, i in zip(rng.integers(0, 60, 9000), rng.integers(0, 700, 9000)) if u != 7}
    known |= {(7, i) for i in range(698)}  # two items are left for this user

    def frame(vectors):
        return spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id int, features array<float>")

    found = best_unknown(frame(users), frame(items), spark.createDataFrame(sorted(known), "user int, item int"), 5).collect()
    best = {}
    for u in range(60):
        mine = sorted((-r.score, r.item) for r in found if r.user == u)[:5]
        best[u] = [i for _, i in mine]
    scores = users @ items.T
    for u in range(60):
        rest = sorted((i for i in range(700) if (u, i) not in known), key=lambda i: (-scores[u, i], i))
        assert best[u] == rest[:5]
    assert len(found) < 60 * 5 * 33


def test_distinct_records_group_by_few_bytes(spark):
    # Made up for the test: records that differ in one text only, and a repeated delivery.
    rows = [("f1", 1, "a", "bc", None), ("f2", 1, "a", "bc", None), ("f1", 1, "ab", "c", None), ("f1", 1, "a", "bc", "")]
    df = spark.createDataFrame(rows, "src_file string, ts int, song string, artist string, agent string")
    assert [r.ts for r in distinct_records(df, ["ts"]).collect()] == [1, 1, 1]
    assert Counter(map(tuple, distinct_records(df, ["song"]).collect())) == {("a",): 2, ("ab",): 1}
    assert [tuple(r) for r in repeated_deliveries(df, ["ts"]).collect()] == [(1, 2, 2)]


@pytest.mark.parametrize("job", ["skip_rate_by_song", "sessionize_by_gap", "skip_rate_by_user", "unusual_traffic_hours",
                                 "duplicate_log_records", "session_summary", "listening_time_by_user"])
def test_listener_reports_shuffle_no_user_agents(spark, job):
    shuffled = [line for line in _plan(getattr(jobs, job)(spark, data_dir("sf0.001"))).splitlines() if "Exchange hashpartitioning" in line]
    assert shuffled and not any("userAgent" in line for line in shuffled)


def test_records_are_sorted_once_after_their_shuffle(spark):
    plan = _plan(jobs.dedupe_log_records(spark, data_dir("sf0.001")))
    assert plan.count("Sort [") == 1 and plan.index("Sort [") < plan.index("Exchange hashpartitioning")
