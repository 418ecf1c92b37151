"""Laws and stated bounds: approximations, sampling, graphs, models, reruns, time zones."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir, rows_of_spark
from starloom.plans import jobs, star
from starloom.plans.inputs import Inputs

FOLDER = "sf0.01"


def test_approx_daily_listeners_within_five_percent(spark):
    exact = {r["activity_date"]: r["active_users"] for r in jobs.daily_active_users(spark, data_dir(FOLDER)).collect()}
    approx = {r["activity_date"]: r["approx_users"] for r in jobs.approx_daily_listeners(spark, data_dir(FOLDER)).collect()}
    assert set(approx) <= set(exact)
    for day, est in approx.items():
        assert abs(est - exact[day]) <= 0.05 * exact[day]


def test_approx_session_length_quantiles_rank_error(spark):
    values = sorted(r["duration_ms"] for r in jobs.session_summary(spark, data_dir(FOLDER)).collect())
    n = len(values)

    def exact(p):
        if p * n <= 1:
            return values[0]
        if p >= 1:
            return values[-1]
        return values[math.ceil(p * n) - 1]

    for r in jobs.approx_session_length_quantiles(spark, data_dir(FOLDER)).collect():
        assert exact(r["q"] - 0.01) <= r["duration_ms"] <= exact(r["q"] + 0.01)


def test_approx_top_songs_bounds(spark):
    plays = Inputs(spark, data_dir(FOLDER)).songplays
    counts = {r["song_id"]: r["n"] for r in plays.groupBy("song_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    reported = {r["song_id"]: r["approx_plays"] for r in jobs.approx_top_songs(spark, data_dir(FOLDER)).collect()}
    for song, c in counts.items():
        if c >= 0.01 * n:
            assert song in reported
        if c < 0.005 * n:
            assert song not in reported
    for song, est in reported.items():
        assert abs(est - counts[song]) <= 0.001 * n


def test_sample_plays_size_and_reproducibility(spark):
    plays = Inputs(spark, data_dir("sf0.1")).songplays
    n = plays.count()
    first = jobs.sample_plays(spark, data_dir("sf0.1"), seed=11)
    size = first.count()
    assert abs(size - 0.01 * n) <= 4 * math.sqrt(0.0099 * n)
    assert first.select("songplay_id").distinct().count() == size
    again = jobs.sample_plays(spark, data_dir("sf0.1"), seed=11)
    assert rows_of_spark(first, first.columns) == rows_of_spark(again, again.columns)


def _listener_sets(spark, folder):
    plays = Inputs(spark, data_dir(folder)).songplays.where(F.col("user_id").isNotNull())
    users = defaultdict(set)
    for r in plays.select("artist_id", "user_id").distinct().collect():
        users[r["artist_id"]].add(r["user_id"])
    return users


def test_artist_components_match_union_find(spark):
    users = _listener_sets(spark, "sf0.001")
    artists = sorted(users)
    parent = {a: a for a in artists}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for i, a in enumerate(artists):
        for b in artists[i + 1:]:
            if len(users[a] & users[b]) >= 3:
                ra, rb = find(a), find(b)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for a in artists:
        members[find(a)].append(a)
    want = {a: min(group) for group in members.values() for a in group}
    got = {r["artist_id"]: r["component"] for r in jobs.artist_coplay_components(spark, data_dir("sf0.001")).collect()}
    assert got == want


def test_artist_rank_matches_power_iteration(spark):
    users = _listener_sets(spark, "sf0.001")
    artists = sorted(users)
    idx = {a: i for i, a in enumerate(artists)}
    n = len(artists)
    w = np.zeros((n, n))
    for a in artists:
        for b in artists:
            if a != b:
                w[idx[a], idx[b]] = len(users[a] & users[b])
    out = w.sum(axis=1)
    p = np.where(out[:, None] > 0, w / np.where(out[:, None] > 0, out[:, None], 1), 1.0 / n)
    rank = np.full(n, 1.0 / n)
    for _ in range(1000):
        rank = 0.15 / n + 0.85 * rank @ p
    got = {r["artist_id"]: r["rank"] for r in jobs.artist_listener_rank(spark, data_dir("sf0.001")).collect()}
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for a in artists:
        assert abs(got[a] - rank[idx[a]]) < 1e-9


def _auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_churn_model_auc_and_reproducible(spark, folder):
    log = Inputs(spark, data_dir(folder)).listen_log
    heavy = {r["userId"] for r in log.where("userId <> ''").groupBy("userId").count().where("count >= 50").collect()}
    scored = jobs.churn_model(spark, data_dir(folder)).collect()
    rows = [r for r in scored if r["user_id"] in heavy]
    assert all(0.0 <= r["churn_probability"] <= 1.0 for r in scored)
    assert _auc([r["churn_probability"] for r in rows], [r["churned"] for r in rows]) >= 0.65
    again = {r["user_id"]: r["churn_probability"] for r in jobs.churn_model(spark, data_dir(folder)).collect()}
    assert all(abs(again[r["user_id"]] - r["churn_probability"]) < 1e-9 for r in scored)


def test_recommendations_are_unheard_and_ten(spark):
    d = Inputs(spark, data_dir("sf0.001"))
    heard = {(r["user_id"], r["song_id"]) for r in d.songplays.select("user_id", "song_id").distinct().collect()}
    recs = jobs.song_recommendations(spark, data_dir("sf0.001")).collect()
    per_user = defaultdict(list)
    for r in recs:
        assert (r["user_id"], r["song_id"]) not in heard
        per_user[r["user_id"]].append(r["rank"])
    assert per_user and all(sorted(v) == list(range(1, len(v) + 1)) and len(v) <= 10 for v in per_user.values())


def test_segments_cover_listeners(spark):
    seg = jobs.listener_segments(spark, data_dir("sf0.001")).collect()
    users = {r["user_id"] for r in seg}
    assert len(users) == len(seg)
    assert {r["segment"] for r in seg} <= set(range(4))


def test_forecast_next_week(spark):
    rows = sorted(jobs.traffic_forecast(spark, data_dir("sf0.001")).collect(), key=lambda r: r["hour_start"])
    assert len(rows) == 168
    gaps = {(b["hour_start"] - a["hour_start"]).total_seconds() for a, b in zip(rows, rows[1:])}
    assert gaps == {3600.0}
    assert all(r["forecast_plays"] >= 0 for r in rows)


def test_full_refresh_is_repeatable(spark):
    first = {r["table_name"]: r["row_count"] for r in jobs.full_refresh(spark, data_dir("sf0.001")).collect()}
    second = {r["table_name"]: r["row_count"] for r in jobs.full_refresh(spark, data_dir("sf0.001")).collect()}
    assert first == second and len(first) == 7


def test_populate_twice_appends_again(spark):
    from starloom.plans import refresh
    from starloom.session import new_database

    d = Inputs(spark, data_dir("sf0.001"))
    db = new_database(spark, "twice")
    refresh.stage_parsed(spark, db, d.listen_log, d.song_catalog)
    once = {r["table_name"]: r["rows_added"] for r in refresh.populate_star(spark, db).collect()}
    again = {r["table_name"]: r["rows_added"] for r in refresh.populate_star(spark, db).collect()}
    # Both tables of the catalogue now hold every row twice.
    assert again == once | {"songplays": 4 * once["songplays"]}
    total = spark.table(f"`{db}`.`users`").count()
    assert total == 2 * once["users"]
    ids = spark.table(f"`{db}`.`songplays`").select("songplay_id")
    assert ids.distinct().count() == ids.count()


def test_time_is_zone_independent(spark):
    events = Inputs(spark, data_dir("sf0.001")).staged_events
    utc = rows_of_spark(star.build_time(events), ["start_time", "hour", "day", "week", "month", "year", "weekday"])
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = rows_of_spark(star.build_time(events), ["start_time", "hour", "day", "week", "month", "year", "weekday"])
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other


def test_first_per_key_ignores_order_and_partitioning(spark):
    events = Inputs(spark, data_dir("sf0.01")).staged_events
    base = rows_of_spark(star.build_users(events), ["user_id", "first_name", "last_name", "gender", "level"])
    shuffled = events.repartition(3, "ts").sortWithinPartitions(F.rand(5))
    doubled = shuffled.unionByName(events)
    assert rows_of_spark(star.build_users(doubled), ["user_id", "first_name", "last_name", "gender", "level"]) == base


def test_week_and_hour_starts_are_zone_independent(spark):
    from starloom.functions.time import hour_start, week_start

    ts = spark.createDataFrame([(1546214399999,), (1764549521154,), (0,), (-1,)], "ts bigint")
    cols = [week_start("ts").alias("w"), hour_start("ts").alias("h")]
    utc = [tuple(r) for r in ts.select(*cols).collect()]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        other = [tuple(r) for r in ts.select(*cols).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other
    assert str(utc[0][0]) == "2018-12-24" and str(utc[0][1]) == "2018-12-30 23:00:00"
    assert str(utc[3][0]) == "1969-12-29" and str(utc[3][1]) == "1969-12-31 23:00:00"


def test_incremental_refresh_ignores_a_stopped_attempt(spark):
    from starloom.plans import refresh
    from starloom.session import new_database
    from starloom.specs import SONGPLAYS, TIME

    d = Inputs(spark, data_dir("sf0.001"))
    db = new_database(spark, "resume")
    assert refresh.incremental_refresh(spark, db, d.listen_log, d.song_catalog, max_files=100) > 0
    # A run that stopped midway: rows of batch 1 written under an attempt never committed.
    events = Inputs(spark, data_dir("sf0.001")).staged_events
    refresh._write_attempt(star.build_time(events), db, TIME, 1, "stopped")
    refresh._write_attempt(
        star.build_songplays(events, Inputs(spark, data_dir("sf0.001")).catalogue), db, SONGPLAYS, 1, "stopped"
    )
    while refresh.incremental_refresh(spark, db, d.listen_log, d.song_catalog, max_files=100):
        pass
    got = {r["table_name"]: r["row_count"] for r in refresh.incremental_counts(spark, db).collect()}
    want = {
        "users": d.users.count(), "songs": d.songs.count(), "artists": d.artists.count(),
        "time": star.build_time(d.staged_events).count(), "songplays": d.songplays.count(),
    }
    assert got == want
    plays = refresh._committed_rows(spark, db, SONGPLAYS)
    columns = [c for c in d.songplays.columns if c != "songplay_id"]
    assert rows_of_spark(plays, columns) == rows_of_spark(d.songplays, columns)
    assert plays.select("songplay_id").distinct().count() == got["songplays"]


def test_refresh_from_folders_keeps_every_record(spark, tmp_path):
    # Made up for the test: records in nested folders, ended by LF, CR and CRLF.
    from starloom.plans import refresh
    from starloom.session import new_database

    def record(item):
        return ('{"userId":"5","level":"free","page":"NextSong","song":"S","artist":"A","length":9.5,"ts":1764549521154,'
                f'"auth":"Logged In","method":"PUT","status":200,"sessionId":1,"itemInSession":{item}}}').encode()

    song = b'{"song_id":"SO1","num_songs":1,"artist_id":"AR1","artist_name":"A","title":"S","duration":9.7,"year":0}\n'
    (tmp_path / "log" / "a" / "b").mkdir(parents=True)
    (tmp_path / "log" / "a" / "1.json").write_bytes(record(0) + b"\r\n" + record(1) + b"\r" + record(2) + b"\n")
    (tmp_path / "log" / "a" / "b" / "2.json").write_bytes(record(3) + b"\nnot a record\n")
    (tmp_path / "songs" / "c").mkdir(parents=True)
    (tmp_path / "songs" / "c" / "1.json").write_bytes(song)
    (tmp_path / "songs" / "2.json").write_bytes(b"{\n")
    db = new_database(spark, "folders")
    out = refresh.refresh_from_folders(spark, db, str(tmp_path / "log"), str(tmp_path / "songs"))
    got = {r["table_name"]: (r["row_count"], r["rejected"]) for r in out.collect()}
    assert got == {
        "staging_events_table": (4, 1), "staging_songs_table": (1, 1), "users": (1, None), "songs": (1, None),
        "artists": (1, None), "time": (4, None), "songplays": (4, None),
    }
    rows = [(r["table_name"], r["fields"]) for r in refresh.stored_contents(spark, db).collect()]
    assert len(rows) == 16 and ("songs", ["SO1", "S", "AR1", "0", "9"]) in rows
