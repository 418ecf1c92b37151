"""The star-schema jobs stated in DuckDB SQL over the input tables, as an independent
statement of what each job returns. Tests run these next to the Spark jobs and compare.

Views expected: listen_log, song_catalog (and log_lines, song_files, log_jsonpaths where
noted). DuckDB's ``strlen`` counts UTF-8 bytes; ``epoch_ms`` gives a zone-free timestamp.
"""

# Accepted staged log records (staging_events_table without its generated key).
STAGED_EVENTS_CTE = """
staged_events AS (
  SELECT artist, auth, firstName, gender, CAST(itemInSession AS SMALLINT) AS itemInSession,
         lastName, CAST(trunc(length) AS DECIMAL(18,0)) AS length, level, location, method, page,
         CAST(trunc(registration) AS DECIMAL(18,0)) AS registration, sessionId, song,
         CAST(status AS SMALLINT) AS status, ts, userAgent,
         CASE WHEN userId = '' THEN NULL ELSE CAST(userId AS BIGINT) END AS userId,
         src_file, listen_log.length AS raw_length
  FROM listen_log
  WHERE (userId IS NULL OR userId = '' OR regexp_full_match(userId, '[0-9]{1,18}'))
    AND (itemInSession IS NULL OR itemInSession BETWEEN -32768 AND 32767)
    AND (status IS NULL OR status BETWEEN -32768 AND 32767)
    AND coalesce(strlen(gender) <= 1, true) AND coalesce(strlen(level) <= 10, true)
    AND coalesce(strlen(auth) <= 20, true) AND coalesce(strlen(method) <= 20, true)
    AND coalesce(strlen(song) <= 256, true)
    AND coalesce(strlen(artist) <= 500, true) AND coalesce(strlen(firstName) <= 500, true)
    AND coalesce(strlen(lastName) <= 500, true) AND coalesce(strlen(location) <= 500, true)
    AND coalesce(strlen(page) <= 500, true) AND coalesce(strlen(userAgent) <= 500, true)
)"""

# Accepted staged catalogue records (staging_songs_table without its generated key).
STAGED_SONGS_CTE = """
staged_songs AS (
  SELECT CAST(num_songs AS INTEGER) AS num_songs, artist_id,
         CAST(trunc(artist_latitude) AS DECIMAL(18,0)) AS artist_latitude,
         CAST(trunc(artist_longitude) AS DECIMAL(18,0)) AS artist_longitude,
         artist_location, artist_name, song_id, title,
         CAST(trunc(duration) AS DECIMAL(18,0)) AS duration, CAST(year AS SMALLINT) AS year,
         song_catalog.duration AS raw_duration
  FROM song_catalog
  WHERE num_songs IS NOT NULL AND artist_id IS NOT NULL AND artist_name IS NOT NULL
    AND song_id IS NOT NULL AND title IS NOT NULL AND duration IS NOT NULL AND year IS NOT NULL
    AND num_songs BETWEEN -2147483648 AND 2147483647 AND year BETWEEN -32768 AND 32767
    AND strlen(artist_id) <= 20 AND strlen(song_id) <= 20
    AND coalesce(strlen(artist_location) <= 500, true)
    AND strlen(artist_name) <= 500 AND strlen(title) <= 500
)"""

USERS_CTE = """
users AS (
  SELECT user_id, first_name, last_name, gender, level FROM (
    SELECT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level,
           row_number() OVER (PARTITION BY userId ORDER BY firstName ASC NULLS LAST,
             lastName ASC NULLS LAST, gender ASC NULLS LAST, level ASC NULLS LAST) AS rn
    FROM staged_events WHERE userId IS NOT NULL) WHERE rn = 1
)"""

SONGS_CTE = """
songs AS (
  SELECT song_id, title, artist_id, year, duration FROM (
    SELECT song_id, title, artist_id, year, duration,
           row_number() OVER (PARTITION BY song_id ORDER BY title ASC NULLS LAST,
             artist_id ASC NULLS LAST, year ASC NULLS LAST, duration ASC NULLS LAST) AS rn
    FROM staged_songs WHERE song_id IS NOT NULL) WHERE rn = 1
)"""

ARTISTS_CTE = """
artists AS (
  SELECT artist_id, name, location, latitude, longitude FROM (
    SELECT artist_id, artist_name AS name, artist_location AS location,
           artist_latitude AS latitude, artist_longitude AS longitude,
           row_number() OVER (PARTITION BY artist_id ORDER BY artist_name ASC NULLS LAST,
             artist_location ASC NULLS LAST, artist_latitude ASC NULLS LAST,
             artist_longitude ASC NULLS LAST) AS rn
    FROM staged_songs WHERE artist_id IS NOT NULL) WHERE rn = 1
)"""

CATALOGUE_CTE = """
catalogue AS (
  SELECT s.song_id, a.artist_id, s.title AS song, a.name AS artist, s.duration AS length
  FROM songs s JOIN artists a ON s.artist_id = a.artist_id
)"""

SONGPLAYS_CTE = """
songplays AS (
  SELECT e.ts AS start_time, e.userId AS user_id, e.level, c.song_id, c.artist_id,
         e.sessionId AS session_id, e.location, e.userAgent AS user_agent, e.page
  FROM staged_events e JOIN catalogue c
    ON rtrim(e.song) = rtrim(c.song) AND rtrim(e.artist) = rtrim(c.artist) AND e.length = c.length
)"""

TIME_CTE = """
time_rows AS (
  SELECT epoch_ms(ts - ts % 1000) AS start_time FROM staged_events WHERE ts IS NOT NULL
),
time_dim AS (
  SELECT start_time, CAST(hour(start_time) AS SMALLINT) AS hour, CAST(day(start_time) AS SMALLINT) AS day,
         CAST(week(start_time) AS SMALLINT) AS week, CAST(month(start_time) AS SMALLINT) AS month,
         CAST(year(start_time) AS SMALLINT) AS year, CAST(dayofweek(start_time) AS SMALLINT) AS weekday
  FROM time_rows
)"""

# Song-play records with their full-precision length, and catalogue entries with the
# full-precision duration of the record each kept song came from (the smallest on ties).
MATCH_INPUT_CTES = """
plays AS (
  SELECT row_number() OVER () AS pid, song, artist, length, raw_length FROM staged_events WHERE page = 'NextSong'
),
kept AS (
  SELECT s.song_id, min(ss.raw_duration) AS dur_raw FROM songs s JOIN staged_songs ss
    ON s.song_id = ss.song_id AND s.title = ss.title AND s.artist_id = ss.artist_id AND s.year = ss.year
   AND s.duration = ss.duration
  GROUP BY s.song_id
),
entries AS (SELECT c.*, k.dur_raw FROM catalogue c LEFT JOIN kept k USING (song_id))"""

STAR_CTES = ",".join(
    [STAGED_EVENTS_CTE, STAGED_SONGS_CTE, USERS_CTE, SONGS_CTE, ARTISTS_CTE, CATALOGUE_CTE, SONGPLAYS_CTE, TIME_CTE,
     MATCH_INPUT_CTES]
)


def with_star(body: str) -> str:
    """Prefix a query with the staged and star-schema CTEs."""
    return f"WITH {STAR_CTES}\n{body}"


STAGED_EVENTS_SQL = with_star(
    "SELECT artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method, "
    "page, registration, sessionId, song, status, ts, userAgent, userId FROM staged_events"
)
STAGED_SONGS_SQL = with_star("SELECT * EXCLUDE (raw_duration) FROM staged_songs")
USERS_SQL = with_star("SELECT * FROM users")
USERS_LATEST_SQL = with_star(
    """SELECT user_id, first_name, last_name, gender, level FROM (
         SELECT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level,
                row_number() OVER (PARTITION BY userId ORDER BY ts DESC NULLS LAST, firstName ASC NULLS LAST,
                  lastName ASC NULLS LAST, gender ASC NULLS LAST, level ASC NULLS LAST) AS rn
         FROM staged_events WHERE userId IS NOT NULL) WHERE rn = 1"""
)
SONGS_SQL = with_star("SELECT * FROM songs")
ARTISTS_SQL = with_star("SELECT * FROM artists")
TIME_SQL = with_star("SELECT * FROM time_dim")
TIME_DISTINCT_SQL = with_star("SELECT DISTINCT * FROM time_dim")
CATALOGUE_SQL = with_star("SELECT * FROM catalogue")
SONGPLAYS_SQL = with_star(
    "SELECT start_time, user_id, level, song_id, artist_id, session_id, location, user_agent FROM songplays"
)
SONGPLAYS_SONG_PAGES_SQL = with_star(
    "SELECT start_time, user_id, level, song_id, artist_id, session_id, location, user_agent "
    "FROM songplays WHERE page = 'NextSong'"
)
