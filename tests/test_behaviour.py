"""Behaviour analyses against their DuckDB statements, and on edges that the tables lack."""

import math
import random
from collections import Counter

import pytest
from conftest import assert_same_rows, data_dir, duck, rows_of_duck
from pyspark.sql import functions as F

from starloom.operators.nearest import nearest_neighbours
from starloom.operators.sequence import latest_before, steps_reached
from starloom.plans import behaviour, behaviour_sql, jobs
from starloom.plans.activity import dedupe_log_records

CASES = {
    "conversion_funnels": behaviour_sql.CONVERSION_FUNNELS_SQL,
    "cancellation_survival": behaviour_sql.CANCELLATION_SURVIVAL_SQL,
    "unusual_traffic_hours": behaviour_sql.UNUSUAL_TRAFFIC_HOURS_SQL,
    "song_feedback": behaviour_sql.SONG_FEEDBACK_SQL,
    "artist_payouts": behaviour_sql.ARTIST_PAYOUTS_SQL,
    "nearest_artists": behaviour_sql.NEAREST_ARTISTS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_job_matches_sql(spark, folder, name):
    path = data_dir(folder)
    assert_same_rows(getattr(jobs, name)(spark, path), duck(path), CASES[name])


def test_audiences_are_estimated_within_bounds(spark, tmp_path):
    path = data_dir("odd")
    log = spark.read.parquet(f"{path}/listen_log.parquet")
    late = F.crc32(F.col("userId").cast("binary")) % 3 == 0
    # The log arrives in two parts, the first of them twice.
    for part in (log.where(~late), log.where(late), log.where(~late)):
        behaviour.add_audience(part, str(tmp_path / "days"))
    got = {str(r[0]): r[1:] for r in behaviour.rolling_listeners(spark, str(tmp_path / "days")).collect()}
    columns = ["activity_date", "listeners_1d", "listeners_7d", "listeners_28d"]
    want = {r[0]: r[1:] for r in rows_of_duck(duck(path), behaviour_sql.ROLLING_LISTENERS_SQL, columns)}
    assert got.keys() == want.keys()
    for day, exact in want.items():
        assert got[day] == pytest.approx(exact, rel=0.05)


def test_neighbours_across_poles_and_meridian(spark):
    rng = random.Random(4)
    places = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]
    places += [(89.9, 10.0), (89.9, -170.0), (-90.0, 0.0), (-90.0, 120.0), (0.0, 180.0), (0.0, -180.0), (0.0, 179.99), (-0.0, 0.0), (0.0, 0.0)]
    places += [(48.1 + rng.random() / 50, 11.5 + rng.random() / 50) for _ in range(60)] + [(52.5, 13.4)] * 12
    points = [(f"p{i:03}", *p) for i, p in enumerate(places)]

    def away(a, b):
        (_, la, lo), (_, lb, lp) = a, b
        la, lo, lb, lp = map(math.radians, (la, lo, lb, lp))
        part = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
        return 2 * 6371 * math.asin(min(1.0, math.sqrt(part)))

    want = {}
    for a in points:
        near = sorted((round(away(a, b), 3), b[0]) for b in points if b is not a)[:5]
        want |= {(a[0], rank): other for rank, (_, other) in enumerate(near, 1)}
    df = spark.createDataFrame(points, "id string, lat double, lon double")
    assert {(r.id, r.rank): r.other_id for r in nearest_neighbours(df).collect()} == want
    assert {tuple(r)[:3] for r in nearest_neighbours(df.limit(2)).collect()} == {("p000", 1, "p001"), ("p001", 1, "p000")}


def test_upgrade_chance_matches_a_long_walk(spark):
    log = spark.read.parquet(f"{data_dir('odd')}/listen_log.parquet")
    got = {r.page: (r.visits, r.upgrade_chance) for r in behaviour.upgrade_paths(log).collect()}
    sessions = {}
    for r in dedupe_log_records(log).where("ts IS NOT NULL").select("sessionId", "ts", "itemInSession", "page").collect():
        sessions.setdefault(r.sessionId, []).append((r.ts, r.itemInSession, r.page))
    visits, moves = Counter(), Counter()
    for records in sessions.values():
        pages = [page for _, _, page in sorted(records)]
        visits.update(pages)
        moves.update(zip(pages, pages[1:], strict=False))
    chance = dict.fromkeys(visits, 0.0)
    for _ in range(3000):
        step = dict.fromkeys(visits, 0.0)
        for (a, b), n in moves.items():
            step[a] += n / visits[a] * chance[b]
        chance = step | {"Submit Upgrade": 1.0}
    assert {p: v for p, (v, _) in got.items()} == visits
    assert {p: c for p, (_, c) in got.items()} == pytest.approx(chance, abs=1e-6)


def test_steps_at_one_place_do_not_follow_each_other(spark):
    rows = [("a", 0, 1, 1), ("a", 0, 1, 2), ("b", 5, 1, 1), ("b", 5, 2, 2), ("b", 104, 1, 3), ("b", 106, 1, 3), ("c", 0, 1, 1), ("c", 101, 1, 2)]
    df = spark.createDataFrame(rows, "key string, ts long, item int, step int")
    got = {tuple(r) for r in steps_reached(df, ["key"], "ts", ["item"], 3, 100).collect()}
    assert got == {rows[0], rows[2], rows[3], rows[4], rows[6]}


def test_latest_value_is_carried_over_many_buckets(spark):
    rows = [(1, 0, "x"), (1, 1, None), (1, 5000, None), (1, 9000, "y"), (1, 9001, None), (2, 3, None), (1, 50000, None)]
    df = spark.createDataFrame(rows, "key int, ts long, v string")
    got = {(r.key, r.ts): r.last for r in latest_before(df, "key", "ts", [], F.col("v"), "last", bucket_ms=1000).collect()}
    assert got == {(1, 0): None, (1, 1): "x", (1, 5000): "x", (1, 9000): "x", (1, 9001): "y", (2, 3): None, (1, 50000): "y"}
