"""Star-schema jobs against their DuckDB statements on every data folder."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, data_dir, duck
from starloom.plans import analytics_sql, jobs, star_sql

FOLDERS = ["sf0.001", "sf0.01", "odd"]

CASES = [
    ("stage_listen_log", star_sql.STAGED_EVENTS_SQL, "stagingEventId"),
    ("stage_song_catalog", star_sql.STAGED_SONGS_SQL, "staging_song_id"),
    ("build_users", star_sql.USERS_SQL, None),
    ("build_users_latest", star_sql.USERS_LATEST_SQL, None),
    ("build_songs", star_sql.SONGS_SQL, None),
    ("build_artists", star_sql.ARTISTS_SQL, None),
    ("build_time", star_sql.TIME_SQL, None),
    ("build_time_distinct", star_sql.TIME_DISTINCT_SQL, None),
    ("song_catalogue", star_sql.CATALOGUE_SQL, None),
    ("build_songplays", star_sql.SONGPLAYS_SQL, "songplay_id"),
    ("build_songplays_song_pages", star_sql.SONGPLAYS_SONG_PAGES_SQL, "songplay_id"),
    ("top_songs", analytics_sql.TOP_SONGS_SQL, None),
    ("top_artists", analytics_sql.TOP_ARTISTS_SQL, None),
    ("traffic_by_hour", analytics_sql.TRAFFIC_BY_HOUR_SQL, None),
    ("weekday_hour_traffic", analytics_sql.WEEKDAY_HOUR_TRAFFIC_SQL, None),
    ("user_activity", analytics_sql.USER_ACTIVITY_SQL, None),
    ("plays_by_level_decade", analytics_sql.PLAYS_BY_LEVEL_DECADE_SQL, None),
    ("star_view", analytics_sql.STAR_VIEW_SQL, "songplay_id"),
    ("top_songs_per_day", analytics_sql.TOP_SONGS_PER_DAY_SQL, None),
    ("plays_rollup", analytics_sql.PLAYS_ROLLUP_SQL, None),
    ("plays_by_state", analytics_sql.PLAYS_BY_STATE_SQL, None),
    ("artist_reach", analytics_sql.ARTIST_REACH_SQL, None),
    ("similar_songs", analytics_sql.SIMILAR_SONGS_SQL, None),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,sql,generated", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, folder, name, sql, generated):
    path = data_dir(folder)
    df = getattr(jobs, name)(spark, path)
    cols = [c for c in df.columns if c != generated]
    assert_same_rows(df, duck(path), sql, cols)
    if generated:
        ids = df.select(generated)
        assert ids.distinct().count() == ids.count()
