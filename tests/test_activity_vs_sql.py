"""Activity analyses, catalogue audits and checks against their DuckDB statements."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, data_dir, duck
from starloom.plans import activity_sql as A
from starloom.plans import analytics_sql, jobs

FOLDERS = ["sf0.001", "sf0.01", "odd"]

CASES = [
    ("events_with_timestamps", A.EVENTS_WITH_TIMESTAMPS_SQL),
    ("daily_active_users", A.DAILY_ACTIVE_USERS_SQL),
    ("page_event_counts", A.PAGE_EVENT_COUNTS_SQL),
    ("error_rate_by_page", A.ERROR_RATE_BY_PAGE_SQL),
    ("user_agent_platforms", A.USER_AGENT_PLATFORMS_SQL),
    ("duplicate_log_records", A.DUPLICATE_LOG_RECORDS_SQL),
    ("dedupe_log_records", A.DEDUPE_LOG_RECORDS_SQL),
    ("late_arrivals", A.LATE_ARRIVALS_SQL),
    ("listening_time_by_user", A.LISTENING_TIME_BY_USER_SQL),
    ("session_summary", A.SESSION_SUMMARY_SQL),
    ("sessionize_by_gap", A.SESSIONIZE_BY_GAP_SQL),
    ("skip_rate_by_song", A.SKIP_RATE_BY_SONG_SQL),
    ("level_transitions", A.LEVEL_TRANSITIONS_SQL),
    ("skip_rate_by_user", A.SKIP_RATE_BY_USER_SQL),
    ("churned_users", A.CHURNED_USERS_SQL),
    ("registration_cohort_retention", A.REGISTRATION_COHORT_RETENTION_SQL),
    ("peak_concurrent_sessions", A.PEAK_CONCURRENT_SESSIONS_SQL),
    ("conflicting_song_records", A.CONFLICTING_SONG_RECORDS_SQL),
    ("artist_name_variants", A.ARTIST_NAME_VARIANTS_SQL),
    ("unmatched_plays", A.UNMATCHED_PLAYS_SQL),
    ("suggest_catalogue_matches", A.SUGGEST_CATALOGUE_MATCHES_SQL),
    ("check_not_null", A.CHECK_NOT_NULL_SQL),
    ("check_domains", A.CHECK_DOMAINS_SQL),
    ("check_primary_key", A.CHECK_PRIMARY_KEY_SQL),
    ("check_foreign_key", A.CHECK_FOREIGN_KEY_SQL),
    ("row_counts", A.ROW_COUNTS_SQL),
    ("user_level_history", A.USER_LEVEL_HISTORY_SQL),
    ("populate_star", A.POPULATE_STAR_SQL),
    ("incremental_refresh", A.INCREMENTAL_REFRESH_SQL),
    ("top_artists", analytics_sql.TOP_ARTISTS_SQL),
    ("match_mode_comparison", A.MATCH_MODE_COMPARISON_SQL),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, folder, name, sql):
    path = data_dir(folder)
    df = getattr(jobs, name)(spark, path)
    assert_same_rows(df, duck(path), sql, list(df.columns))
