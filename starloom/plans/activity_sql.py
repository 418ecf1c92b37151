"""The activity-log analyses, catalogue audits and checks stated in DuckDB SQL.

Ordered logic uses plain window functions over whole keys, and peak concurrency is checked
by brute force at every candidate instant: simple statements of the same results.
"""

from starloom.plans.star_sql import with_star

KNOWN_USER = "(userId IS NOT NULL AND userId <> '')"

DEDUPED_LOG = """(SELECT min(src_file) AS src_file, artist, auth, firstName, gender, itemInSession, lastName,
        length, level, location, method, page, registration, sessionId, song, status, ts, userAgent, userId
 FROM listen_log GROUP BY ALL)"""

EVENTS_WITH_TIMESTAMPS_SQL = (
    "SELECT src_file, sessionId, itemInSession, userId, page, ts, epoch_ms(ts) AS event_time FROM listen_log"
)
DAILY_ACTIVE_USERS_SQL = f"""
SELECT CAST(epoch_ms(ts) AS DATE) AS activity_date,
       count(DISTINCT CASE WHEN {KNOWN_USER} THEN userId END) AS active_users, count(*) AS events
FROM listen_log WHERE ts IS NOT NULL GROUP BY 1"""
PAGE_EVENT_COUNTS_SQL = f"""
SELECT page, auth, count(*) AS events, count(DISTINCT CASE WHEN {KNOWN_USER} THEN userId END) AS users
FROM listen_log GROUP BY 1, 2"""
ERROR_RATE_BY_PAGE_SQL = """
SELECT page, count(*) AS requests, count(*) FILTER (WHERE status >= 400) AS errors,
       count(*) FILTER (WHERE status >= 400) / count(*) AS error_rate
FROM listen_log GROUP BY 1"""
USER_AGENT_PLATFORMS_SQL = f"""
SELECT CASE WHEN contains(userAgent, 'iPhone') THEN 'iOS' WHEN contains(userAgent, 'Android') THEN 'Android'
            WHEN contains(userAgent, 'Macintosh') THEN 'macOS' WHEN contains(userAgent, 'Windows') THEN 'Windows'
            WHEN contains(userAgent, 'Linux') THEN 'Linux' ELSE 'other' END AS platform,
       count(*) AS events, count(DISTINCT CASE WHEN {KNOWN_USER} THEN userId END) AS listeners
FROM listen_log WHERE userAgent IS NOT NULL GROUP BY 1"""
DUPLICATE_LOG_RECORDS_SQL = """
SELECT userId, sessionId, itemInSession, ts, page, count(*) AS copies, count(DISTINCT src_file) AS files
FROM listen_log
GROUP BY artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method, page,
         registration, sessionId, song, status, ts, userAgent, userId
HAVING count(*) >= 2"""
DEDUPE_LOG_RECORDS_SQL = f"SELECT * FROM {DEDUPED_LOG}"
LATE_ARRIVALS_SQL = """
SELECT CAST(floor(lateness / 3600000) AS BIGINT) AS late_hours, count(*) AS rows FROM (
  SELECT epoch_ms(strptime(regexp_extract(src_file, '(\\d{4}-\\d{2}-\\d{2}-\\d{2})-[^/]*$', 1), '%Y-%m-%d-%H')) - ts
         AS lateness
  FROM listen_log WHERE ts IS NOT NULL)
WHERE lateness >= 3600000 GROUP BY 1"""
LISTENING_TIME_BY_USER_SQL = f"""
SELECT userId AS user_id, count(*) AS plays, coalesce(sum(length), 0.0) AS listening_seconds
FROM {DEDUPED_LOG} WHERE {KNOWN_USER} AND page = 'NextSong' GROUP BY 1"""
SESSION_SUMMARY_BODY = f"""
SELECT sessionId, min(CASE WHEN {KNOWN_USER} THEN userId END) AS user_id, min(ts) AS start_ts, max(ts) AS end_ts,
       max(ts) - min(ts) AS duration_ms, count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM {DEDUPED_LOG} WHERE ts IS NOT NULL GROUP BY sessionId"""
SESSION_SUMMARY_SQL = SESSION_SUMMARY_BODY
SESSIONIZE_BY_GAP_SQL = f"""
WITH r AS (SELECT userId, ts, sessionId FROM {DEDUPED_LOG} WHERE ts IS NOT NULL AND {KNOWN_USER}),
f AS (SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY userId ORDER BY ts) IS NULL
                       OR ts - lag(ts) OVER (PARTITION BY userId ORDER BY ts) > 1800000 THEN 1 ELSE 0 END AS new
      FROM r),
n AS (SELECT *, sum(new) OVER (PARTITION BY userId ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                AS session_no FROM f)
SELECT userId AS user_id, CAST(session_no AS INTEGER) AS session_no, min(ts) AS start_ts, max(ts) AS end_ts,
       count(*) AS events, count(DISTINCT sessionId) AS source_sessions
FROM n GROUP BY 1, 2"""
USER_LEVEL_HISTORY_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession, level) AS n
           FROM {DEDUPED_LOG} WHERE ts IS NOT NULL AND {KNOWN_USER}),
f AS (SELECT *, CASE WHEN level IS DISTINCT FROM lag(level) OVER (PARTITION BY userId ORDER BY n) THEN 1 ELSE 0 END AS new
      FROM r),
p AS (SELECT *, sum(new) OVER (PARTITION BY userId ORDER BY n) AS period_no FROM f),
g AS (SELECT userId, period_no, level, min(ts) AS valid_from, count(*) FILTER (WHERE page = 'NextSong') AS plays
      FROM p GROUP BY ALL)
SELECT userId AS user_id, CAST(period_no AS INTEGER) AS period_no, level, valid_from,
       lead(valid_from) OVER (PARTITION BY userId ORDER BY period_no) AS valid_to, plays
FROM g"""
SKIP_RATE_BY_SONG_SQL = f"""
WITH r AS (SELECT *, lead(ts) OVER (PARTITION BY sessionId ORDER BY ts, itemInSession, page, song, artist) AS next_ts
           FROM {DEDUPED_LOG} WHERE ts IS NOT NULL)
SELECT song, artist, count(*) AS plays,
       count(*) FILTER (WHERE next_ts IS NOT NULL AND next_ts - ts < 30000) AS skips,
       count(*) FILTER (WHERE next_ts IS NOT NULL AND next_ts - ts < 30000) / count(*) AS skip_rate
FROM r WHERE page = 'NextSong' GROUP BY 1, 2"""
SKIP_RATE_BY_USER_SQL = f"""
WITH r AS (SELECT *, lead(ts) OVER (PARTITION BY sessionId ORDER BY ts, itemInSession, page, song, artist) AS next_ts
           FROM {DEDUPED_LOG} WHERE ts IS NOT NULL)
SELECT userId AS user_id, avg(CASE WHEN next_ts IS NOT NULL AND next_ts - ts < 30000 THEN 1.0 ELSE 0.0 END)
         AS skip_share
FROM r WHERE page = 'NextSong' AND {KNOWN_USER} GROUP BY 1"""
LEVEL_TRANSITIONS_SQL = f"""
WITH r AS (SELECT userId, level,
                  lead(level) OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession, level) AS next_level
           FROM {DEDUPED_LOG} WHERE ts IS NOT NULL AND {KNOWN_USER}),
t AS (SELECT userId, CASE WHEN level = 'free' AND next_level = 'paid' THEN 'free_to_paid'
                          WHEN level = 'paid' AND next_level = 'free' THEN 'paid_to_free' END AS transition FROM r)
SELECT transition, count(*) AS transitions, count(DISTINCT userId) AS users
FROM t WHERE transition IS NOT NULL GROUP BY 1"""
CHURNED_USERS_SQL = f"""
WITH r AS (SELECT * FROM {DEDUPED_LOG} WHERE {KNOWN_USER}),
c AS (SELECT userId, min(ts) AS churn_ts FROM r
      WHERE page = 'Cancellation Confirmation' AND ts IS NOT NULL GROUP BY 1)
SELECT c.userId AS user_id, c.churn_ts,
       (SELECT min(level) FROM r WHERE r.userId = c.userId AND r.ts = c.churn_ts
          AND r.page = 'Cancellation Confirmation') AS level,
       (SELECT count(*) FROM r WHERE r.userId = c.userId AND r.page = 'NextSong' AND r.ts < c.churn_ts)
          AS plays_before
FROM c"""
REGISTRATION_COHORT_RETENTION_SQL = f"""
WITH r AS (SELECT * FROM listen_log WHERE {KNOWN_USER}),
c AS (SELECT userId, CAST(date_trunc('week', epoch_ms(CAST(trunc(min(registration)) AS BIGINT))) AS DATE) AS cohort_week
      FROM r WHERE registration IS NOT NULL GROUP BY 1),
a AS (SELECT DISTINCT userId, CAST(date_trunc('week', epoch_ms(ts)) AS DATE) AS activity_week
      FROM r WHERE ts IS NOT NULL),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_week, a.activity_week, count(DISTINCT a.userId) AS users, s.cohort_size
FROM a JOIN c USING (userId) JOIN s USING (cohort_week) GROUP BY c.cohort_week, a.activity_week, s.cohort_size"""
PEAK_CONCURRENT_SESSIONS_SQL = f"""
WITH s AS (SELECT start_ts, end_ts FROM ({SESSION_SUMMARY_BODY})),
days AS (SELECT DISTINCT CAST(d AS DATE) AS day FROM s,
         generate_series(CAST(epoch_ms(start_ts) AS DATE), CAST(epoch_ms(end_ts) AS DATE), INTERVAL 1 DAY) g(d)),
candidates AS (
  SELECT day, epoch_ms(CAST(day AS TIMESTAMP)) AS t FROM days
  UNION
  SELECT CAST(epoch_ms(start_ts) AS DATE) AS day, start_ts AS t FROM s)
SELECT c.day, max((SELECT count(*) FROM s WHERE s.start_ts <= c.t AND s.end_ts >= c.t)) AS peak_sessions
FROM candidates c GROUP BY c.day"""
CONFLICTING_SONG_RECORDS_SQL = """
SELECT song_id, sum(n) AS records, count(*) AS variants FROM (
  SELECT song_id, count(*) AS n FROM song_catalog
  GROUP BY song_id, num_songs, artist_id, artist_latitude, artist_longitude, artist_location, artist_name, title,
           duration, year) GROUP BY song_id HAVING count(*) >= 2"""
ARTIST_NAME_VARIANTS_SQL = with_star(
    """SELECT v.artist_id, v.names, a.name AS kept_name FROM (
         SELECT artist_id, count(DISTINCT artist_name) AS names FROM song_catalog
         WHERE artist_name IS NOT NULL GROUP BY 1 HAVING count(DISTINCT artist_name) >= 2) v
       LEFT JOIN artists a USING (artist_id)"""
)
UNMATCHED_PLAYS_SQL = with_star(
    """SELECT song, artist, count(*) AS plays FROM staged_events e
       WHERE page = 'NextSong' AND NOT EXISTS (
         SELECT 1 FROM catalogue c WHERE rtrim(e.song) = rtrim(c.song) AND rtrim(e.artist) = rtrim(c.artist)
           AND e.length = c.length)
       GROUP BY 1, 2"""
)

_MARKED_WORDS = r"""list_distinct(list_concat(
  [('s ' || w) FOR w IN regexp_split_to_array(lower(nfc_normalize(coalesce({0}.song, ''))), '[ \t\r\n]+') IF w <> ''],
  [('a ' || w) FOR w IN regexp_split_to_array(lower(nfc_normalize(coalesce({0}.artist, ''))), '[ \t\r\n]+') IF w <> '']))"""
SUGGEST_CATALOGUE_MATCHES_SQL = with_star(
    f"""SELECT m.song, m.artist, m.length, any_value(m.plays) AS plays,
          arg_min(p.song_id, (-p.similarity, abs(m.length - p.length), p.song_id)) AS song_id, max(p.similarity) AS similarity
        FROM (SELECT *, {_MARKED_WORDS.format("x")} AS words FROM (
          SELECT song, artist, length, count(*) AS plays FROM staged_events e
          WHERE page = 'NextSong' AND NOT EXISTS (
            SELECT 1 FROM catalogue c WHERE rtrim(e.song) = rtrim(c.song) AND rtrim(e.artist) = rtrim(c.artist)
              AND e.length = c.length)
          GROUP BY 1, 2, 3) x) m
        LEFT JOIN LATERAL (
          SELECT c.song_id, c.length, len(list_intersect(m.words, c.words)) / len(list_distinct(list_concat(m.words, c.words))) AS similarity
          FROM (SELECT *, {_MARKED_WORDS.format("y")} AS words FROM catalogue y) c
          WHERE abs(c.length - m.length) <= 1) p ON p.similarity >= 0.5
        GROUP BY m.song, m.artist, m.length"""
)
CHECK_NOT_NULL_SQL = """
SELECT * FROM (SELECT count(*) FILTER (WHERE num_songs IS NULL) AS num_songs,
                      count(*) FILTER (WHERE artist_id IS NULL) AS artist_id,
                      count(*) FILTER (WHERE artist_name IS NULL) AS artist_name,
                      count(*) FILTER (WHERE song_id IS NULL) AS song_id,
                      count(*) FILTER (WHERE title IS NULL) AS title,
                      count(*) FILTER (WHERE duration IS NULL) AS duration,
                      count(*) FILTER (WHERE year IS NULL) AS year FROM song_catalog)
UNPIVOT (violations FOR column_name IN (num_songs, artist_id, artist_name, song_id, title, duration, year))"""


def _wide(table: str, column: str, width: int) -> str:
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, 'too_wide' AS rule, count(*) AS violations "
            f"FROM {table} WHERE strlen({column}) > {width}")


def _range(table: str, column: str, lo: int, hi: int) -> str:
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, 'out_of_range' AS rule, count(*) AS violations "
            f"FROM {table} WHERE {column} < {lo} OR {column} > {hi}")


_DOMAIN_PARTS = [
    _wide("listen_log", c, w)
    for c, w in [("artist", 500), ("auth", 20), ("firstName", 500), ("gender", 1), ("lastName", 500), ("level", 10),
                 ("location", 500), ("method", 20), ("page", 500), ("song", 256), ("userAgent", 500)]
] + [
    _range("listen_log", c, -32768, 32767) for c in ("itemInSession", "sessionId", "status")
] + [
    "SELECT 'listen_log', 'userId', 'out_of_range', count(*) FROM listen_log "
    "WHERE regexp_full_match(userId, '[0-9]+') AND (length(userId) > 10 OR CAST(userId AS HUGEINT) > 32767)",
    "SELECT 'listen_log', 'userId', 'not_a_number', count(*) FROM listen_log "
    "WHERE userId <> '' AND NOT regexp_full_match(userId, '[0-9]+')",
] + [
    _wide("song_catalog", c, w)
    for c, w in [("artist_id", 20), ("artist_location", 500), ("artist_name", 500), ("song_id", 20), ("title", 500)]
] + [
    _range("song_catalog", "num_songs", -2147483648, 2147483647),
    _range("song_catalog", "year", -32768, 32767),
]
CHECK_DOMAINS_SQL = "SELECT * FROM (" + "\nUNION ALL\n".join(_DOMAIN_PARTS) + ") WHERE violations > 0"

CHECK_PRIMARY_KEY_SQL = with_star(
    """SELECT 'users' AS table_name, CAST(user_id AS VARCHAR) AS key_value, count(*) AS row_count FROM users
         GROUP BY 1, 2 HAVING count(*) > 1 OR CAST(user_id AS VARCHAR) IS NULL
       UNION ALL SELECT 'songs', song_id, count(*) FROM songs GROUP BY 1, 2 HAVING count(*) > 1 OR song_id IS NULL
       UNION ALL SELECT 'artists', artist_id, count(*) FROM artists GROUP BY 1, 2
         HAVING count(*) > 1 OR artist_id IS NULL
       UNION ALL SELECT 'time', strftime(start_time, '%Y-%m-%d %H:%M:%S'), count(*) FROM time_dim GROUP BY 1, 2
         HAVING count(*) > 1 OR strftime(start_time, '%Y-%m-%d %H:%M:%S') IS NULL"""
)
CHECK_FOREIGN_KEY_SQL = with_star(
    """SELECT 'user_id' AS fk_column, CAST(user_id AS VARCHAR) AS key_value, count(*) AS row_count FROM songplays p
         WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = p.user_id) GROUP BY 1, 2
       UNION ALL SELECT 'song_id', song_id, count(*) FROM songplays p
         WHERE song_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM songs s WHERE s.song_id = p.song_id) GROUP BY 1, 2
       UNION ALL SELECT 'artist_id', artist_id, count(*) FROM songplays p
         WHERE artist_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM artists a WHERE a.artist_id = p.artist_id)
         GROUP BY 1, 2
       UNION ALL SELECT 'start_time', strftime(epoch_ms(start_time - start_time % 1000), '%Y-%m-%d %H:%M:%S'), count(*)
         FROM songplays p WHERE start_time IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM time_dim t WHERE t.start_time = epoch_ms(p.start_time - p.start_time % 1000)) GROUP BY 1, 2"""
)
ROW_COUNTS_SQL = with_star(
    """SELECT 'staging_events_table' AS table_name, count(*) AS row_count FROM staged_events
       UNION ALL SELECT 'staging_songs_table', count(*) FROM staged_songs
       UNION ALL SELECT 'users', count(*) FROM users UNION ALL SELECT 'songs', count(*) FROM songs
       UNION ALL SELECT 'artists', count(*) FROM artists UNION ALL SELECT 'time', count(*) FROM time_dim
       UNION ALL SELECT 'songplays', count(*) FROM songplays"""
)
POPULATE_STAR_SQL = with_star(
    """SELECT 'users' AS table_name, count(*) AS rows_added FROM users UNION ALL SELECT 'songs', count(*) FROM songs
       UNION ALL SELECT 'artists', count(*) FROM artists UNION ALL SELECT 'time', count(*) FROM time_dim
       UNION ALL SELECT 'songplays', count(*) FROM songplays"""
)
INCREMENTAL_REFRESH_SQL = with_star(
    """SELECT 'users' AS table_name, count(*) AS row_count FROM users UNION ALL SELECT 'songs', count(*) FROM songs
       UNION ALL SELECT 'artists', count(*) FROM artists UNION ALL SELECT 'time', count(*) FROM time_dim
       UNION ALL SELECT 'songplays', count(*) FROM songplays"""
)
# Rows of cancelled listeners and of all others in each table, as if both had been loaded apart.
ERASE_CANCELLED_LISTENERS_SQL = with_star(
    """SELECT table_name, count(*) FILTER (WHERE id IN (FROM cancelled)) AS removed,
              count(*) FILTER (WHERE id IS NULL OR id NOT IN (FROM cancelled)) AS row_count
       FROM (SELECT 'staging_events_table' AS table_name, userId AS id FROM staged_events
             UNION ALL SELECT 'staging_songs_table', NULL FROM staged_songs UNION ALL SELECT 'users', user_id FROM users
             UNION ALL SELECT 'songs', NULL FROM songs UNION ALL SELECT 'artists', NULL FROM artists
             UNION ALL SELECT 'time', userId FROM staged_events WHERE ts IS NOT NULL
             UNION ALL SELECT 'songplays', user_id FROM songplays)
       GROUP BY table_name"""
).replace(
    "WITH ",
    """WITH cancelled AS (SELECT DISTINCT TRY_CAST(userId AS BIGINT) FROM listen_log
      WHERE page = 'Cancellation Confirmation' AND ts IS NOT NULL AND userId <> ''),""",
    1,
)

_MATCH = "rtrim(p.song) = rtrim(e.song) AND rtrim(p.artist) = rtrim(e.artist)"
_RELAXED = ("lower(nfc_normalize(rtrim(p.song))) = lower(nfc_normalize(rtrim(e.song))) AND "
            "lower(nfc_normalize(rtrim(p.artist))) = lower(nfc_normalize(rtrim(e.artist)))")
MATCH_MODE_COMPARISON_SQL = with_star(
    f"""SELECT mode, count(*) AS facts, count(DISTINCT pid) AS matched_plays FROM (
         SELECT 'truncate' AS mode, p.pid FROM plays p JOIN entries e ON {_MATCH} AND p.length = e.length
         UNION ALL SELECT 'round', p.pid FROM plays p JOIN entries e
           ON {_MATCH} AND round(p.raw_length) = round(e.dur_raw)
         UNION ALL SELECT 'exact', p.pid FROM plays p JOIN entries e ON {_MATCH} AND p.raw_length = e.dur_raw
         UNION ALL SELECT 'relaxed', p.pid FROM plays p JOIN entries e ON {_RELAXED} AND p.length = e.length)
       GROUP BY mode""",
)
