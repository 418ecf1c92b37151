"""The analytics jobs stated in DuckDB SQL, built on the star-schema CTEs."""

from starloom.plans.star_sql import with_star

TOP_SONGS_SQL = with_star(
    """SELECT CAST(row_number() OVER (ORDER BY plays DESC, song_id) AS INTEGER) AS rank, song_id, title, plays
       FROM (SELECT p.song_id, s.title, count(*) AS plays FROM songplays p LEFT JOIN songs s USING (song_id)
             GROUP BY p.song_id, s.title)
       ORDER BY plays DESC, song_id LIMIT 10"""
)
TOP_ARTISTS_SQL = with_star(
    """SELECT CAST(row_number() OVER (ORDER BY plays DESC, artist_id) AS INTEGER) AS rank, artist_id, name, plays
       FROM (SELECT p.artist_id, a.name, count(*) AS plays FROM songplays p LEFT JOIN artists a USING (artist_id)
             GROUP BY p.artist_id, a.name)
       ORDER BY plays DESC, artist_id LIMIT 10"""
)
TRAFFIC_BY_HOUR_SQL = with_star(
    """SELECT CAST(hour(epoch_ms(start_time - start_time % 1000)) AS SMALLINT) AS hour,
              count(*) AS plays, count(DISTINCT user_id) AS listeners
       FROM songplays WHERE start_time IS NOT NULL GROUP BY 1"""
)
WEEKDAY_HOUR_TRAFFIC_SQL = with_star(
    """SELECT CAST(dayofweek(epoch_ms(start_time - start_time % 1000)) AS SMALLINT) AS weekday,
              CAST(hour(epoch_ms(start_time - start_time % 1000)) AS SMALLINT) AS hour,
              count(*) AS plays, count(DISTINCT user_id) AS listeners
       FROM songplays WHERE start_time IS NOT NULL GROUP BY 1, 2"""
)
USER_ACTIVITY_SQL = with_star(
    """SELECT p.user_id, u.level, u.gender, count(*) AS plays, count(DISTINCT p.session_id) AS sessions,
              count(DISTINCT p.song_id) AS songs
       FROM songplays p LEFT JOIN users u ON p.user_id = u.user_id
       WHERE p.user_id IS NOT NULL GROUP BY p.user_id, u.level, u.gender"""
)
PLAYS_BY_LEVEL_DECADE_SQL = with_star(
    """SELECT p.level, CASE WHEN s.year <> 0 THEN CAST(floor(s.year / 10) * 10 AS INTEGER) END AS decade,
              count(*) AS plays
       FROM songplays p LEFT JOIN songs s USING (song_id) GROUP BY 1, 2"""
)
STAR_VIEW_SQL = with_star(
    """SELECT p.start_time, p.user_id, p.level, p.song_id, p.artist_id, p.session_id, p.location, p.user_agent,
              u.first_name, u.last_name, u.gender, u.level AS user_level, s.title, s.year AS song_year, s.duration,
              a.name AS artist_name, a.location AS artist_location,
              t.hour, t.day, t.week, t.month, t.year, t.weekday
       FROM songplays p
       LEFT JOIN users u ON p.user_id = u.user_id
       LEFT JOIN songs s ON p.song_id = s.song_id
       LEFT JOIN artists a ON p.artist_id = a.artist_id
       LEFT JOIN (SELECT DISTINCT * FROM time_dim) t ON t.start_time = epoch_ms(p.start_time - p.start_time % 1000)"""
)
TOP_SONGS_PER_DAY_SQL = with_star(
    """SELECT play_date, CAST(rank AS INTEGER) AS rank, song_id, plays FROM (
         SELECT play_date, song_id, plays,
                row_number() OVER (PARTITION BY play_date ORDER BY plays DESC, song_id) AS rank
         FROM (SELECT CAST(epoch_ms(start_time) AS DATE) AS play_date, song_id, count(*) AS plays
               FROM songplays WHERE start_time IS NOT NULL GROUP BY 1, 2))
       WHERE rank <= 3"""
)
PLAYS_ROLLUP_SQL = with_star(
    """SELECT CAST(year(t) AS SMALLINT) AS year, CAST(month(t) AS SMALLINT) AS month,
              CAST(day(t) AS SMALLINT) AS day, count(*) AS plays
       FROM (SELECT epoch_ms(start_time - start_time % 1000) AS t FROM songplays WHERE start_time IS NOT NULL)
       GROUP BY ROLLUP (year(t), month(t), day(t))"""
)
PLAYS_BY_STATE_SQL = with_star(
    """SELECT state, count(*) AS plays, count(DISTINCT user_id) AS listeners FROM (
         SELECT DISTINCT p.rid, p.user_id, unnest(string_split(p.tail, '-')) AS state FROM (
           SELECT row_number() OVER () AS rid, user_id,
                  split_part(location, ', ', -1) AS tail
           FROM songplays WHERE location IS NOT NULL AND contains(location, ', ')) p)
       GROUP BY state"""
)
ARTIST_REACH_SQL = with_star(
    """SELECT p.artist_id, a.name, count(*) AS plays, count(DISTINCT p.user_id) AS listeners,
              count(DISTINCT CASE WHEN p.level = 'paid' THEN p.user_id END) AS paid_listeners
       FROM songplays p LEFT JOIN artists a USING (artist_id) GROUP BY p.artist_id, a.name"""
)
SIMILAR_SONGS_SQL = with_star(
    """SELECT song_id, CAST(rank AS INTEGER) AS rank, other_song_id, sessions FROM (
         SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY sessions DESC, other_song_id) AS rank
         FROM (SELECT a.song_id, b.song_id AS other_song_id, count(*) AS sessions
               FROM (SELECT DISTINCT session_id, song_id FROM songplays WHERE session_id IS NOT NULL) a
               JOIN (SELECT DISTINCT session_id, song_id FROM songplays WHERE session_id IS NOT NULL) b
                 ON a.session_id = b.session_id AND a.song_id <> b.song_id
               GROUP BY 1, 2))
       WHERE rank <= 5"""
)
