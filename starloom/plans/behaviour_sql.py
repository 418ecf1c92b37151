"""The behaviour analyses stated in DuckDB SQL over the input tables, for tests."""

from starloom.plans.activity_sql import DEDUPED_LOG
from starloom.plans.star_sql import with_star

_TIME = "CASE WHEN ts BETWEEN 0 AND 99999999999 THEN ts * 1000 ELSE ts END"
_LISTENERS = f"SELECT *, {_TIME} AS time FROM listen_log WHERE ts IS NOT NULL AND userId <> ''"

CONVERSION_FUNNELS_SQL = f"""
WITH steps(funnel, step, page, page1, page2) AS (VALUES
  ('upgrade', 1, 'Roll Advert', NULL, NULL), ('upgrade', 2, 'Upgrade', 'Roll Advert', NULL),
  ('upgrade', 3, 'Submit Upgrade', 'Roll Advert', 'Upgrade'),
  ('downgrade', 1, 'Downgrade', NULL, NULL), ('downgrade', 2, 'Submit Downgrade', 'Downgrade', NULL),
  ('registration', 1, 'Register', NULL, NULL), ('registration', 2, 'Submit Registration', 'Register', NULL),
  ('cancellation', 1, 'Cancel', NULL, NULL), ('cancellation', 2, 'Cancellation Confirmation', 'Cancel', NULL)),
r AS (SELECT DISTINCT sessionId, page, (ts, itemInSession) AS place, ts FROM {DEDUPED_LOG} WHERE ts IS NOT NULL)
SELECT funnel, CAST(step AS INTEGER) AS step, page, (SELECT count(DISTINCT c.sessionId) FROM r c WHERE c.page = s.page AND (s.step = 1
  OR s.step = 2 AND EXISTS (FROM r a WHERE a.sessionId = c.sessionId AND a.page = s.page1 AND a.place < c.place
                            AND c.ts - a.ts <= 1800000)
  OR s.step = 3 AND EXISTS (FROM r a JOIN r b ON a.sessionId = b.sessionId WHERE a.sessionId = c.sessionId
                            AND a.page = s.page1 AND b.page = s.page2 AND a.place < b.place AND b.place < c.place
                            AND c.ts - a.ts <= 1800000))) AS sessions
FROM steps s"""

#: Exact counts; the job estimates them.
ROLLING_LISTENERS_SQL = f"""
WITH d AS (SELECT DISTINCT CAST(epoch_ms(time) AS DATE) AS day, userId FROM ({_LISTENERS}))
SELECT a.day AS activity_date, count(DISTINCT b.userId) FILTER (WHERE b.day = a.day) AS listeners_1d,
       count(DISTINCT b.userId) FILTER (WHERE b.day > a.day - 7) AS listeners_7d, count(DISTINCT b.userId) AS listeners_28d
FROM (SELECT DISTINCT day FROM d) a JOIN d b ON b.day <= a.day AND b.day > a.day - 28 GROUP BY a.day"""

CANCELLATION_SURVIVAL_SQL = f"""
WITH r AS ({_LISTENERS}),
s AS (SELECT userId, min(time) AS start, min(time) FILTER (WHERE page = 'Cancellation Confirmation') AS gone FROM r GROUP BY 1),
u AS (SELECT (SELECT min(level) FROM r WHERE r.userId = s.userId AND r.time = s.start) AS level, gone IS NOT NULL AS cancelled,
             (coalesce(gone, (SELECT max(time) FROM r)) - start) // 86400000 AS day FROM s),
c AS (SELECT level, day, count(*) AS cancelled, (SELECT count(*) FROM u v WHERE v.level = u.level AND v.day >= u.day) AS at_risk
      FROM u WHERE cancelled GROUP BY level, day)
SELECT level, day, at_risk, cancelled,
       (SELECT product(1 - e.cancelled / e.at_risk) FROM c e WHERE e.level = c.level AND e.day <= c.day) AS survival
FROM c"""

UNUSUAL_TRAFFIC_HOURS_SQL = f"""
WITH t AS (SELECT date_trunc('hour', epoch_ms({_TIME})) AS hour_start, count(*) AS n FROM {DEDUPED_LOG} WHERE ts IS NOT NULL GROUP BY 1),
g AS (SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM t),
h AS (SELECT hour_start, coalesce(n, 0) AS records, dayofweek(hour_start) * 24 + hour(hour_start) AS place
      FROM g LEFT JOIN t USING (hour_start)),
e AS (SELECT *, median(records) OVER (PARTITION BY place) AS expected FROM h),
d AS (SELECT *, greatest(median(abs(records - expected)) OVER (PARTITION BY place), 1) AS spread FROM e)
SELECT hour_start, records, expected, (records - expected) / spread AS deviation FROM d WHERE abs(records - expected) > 5 * spread"""

SONG_FEEDBACK_SQL = f"""
WITH r AS (SELECT *, (ts, itemInSession) AS place FROM {DEDUPED_LOG} WHERE ts IS NOT NULL),
p AS (SELECT sessionId, place, song, artist, row_number() OVER (PARTITION BY sessionId, place ORDER BY song NULLS LAST, artist NULLS LAST) AS n
      FROM r WHERE page = 'NextSong'),
f AS (SELECT r.page, p.song, p.artist FROM r JOIN p ON p.sessionId = r.sessionId AND p.n = 1
      AND p.place = (SELECT max(q.place) FROM p q WHERE q.sessionId = r.sessionId AND q.place < r.place)
      WHERE r.page IN ('Thumbs Up', 'Thumbs Down', 'Add to Playlist')
      UNION ALL SELECT 'NextSong', song, artist FROM p)
SELECT song, artist, count(*) FILTER (WHERE page = 'NextSong') AS plays, count(*) FILTER (WHERE page = 'Thumbs Up') AS thumbs_up,
       count(*) FILTER (WHERE page = 'Thumbs Down') AS thumbs_down, count(*) FILTER (WHERE page = 'Add to Playlist') AS playlist_adds
FROM f GROUP BY song, artist"""

ARTIST_PAYOUTS_SQL = with_star(
    """, m AS (SELECT CAST(date_trunc('month', epoch_ms(CASE WHEN start_time BETWEEN 0 AND 99999999999 THEN start_time * 1000
                 ELSE start_time END)) AS DATE) AS month, user_id, artist_id, count(*) AS plays
               FROM songplays WHERE level = 'paid' AND user_id IS NOT NULL AND start_time IS NOT NULL GROUP BY ALL),
       s AS (SELECT *, plays / sum(plays) OVER (PARTITION BY month, user_id) AS share FROM m)
       SELECT month, artist_id, CAST(sum(plays) AS BIGINT) AS plays, count(*) AS listeners, sum(share) AS payout
       FROM s GROUP BY month, artist_id"""
).replace("FROM listen_log", f"FROM {DEDUPED_LOG} listen_log", 1)

NEAREST_ARTISTS_SQL = """
WITH p AS (SELECT artist_id AS id, min((artist_latitude, artist_longitude)) AS home FROM song_catalog
           WHERE artist_latitude BETWEEN -90 AND 90 AND artist_longitude BETWEEN -180 AND 180 AND artist_id IS NOT NULL GROUP BY 1),
q AS (SELECT id, radians(home[1]) AS lat, radians(home[2]) AS lon FROM p),
d AS (SELECT a.id AS artist_id, b.id AS other_artist_id, 2 * 6371 * asin(sqrt(least(1, sin((b.lat - a.lat) / 2) ** 2
               + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2))) AS distance_km FROM q a JOIN q b ON a.id <> b.id)
SELECT artist_id, CAST(row_number() OVER (PARTITION BY artist_id ORDER BY round(distance_km, 3), other_artist_id) AS INTEGER) AS rank,
       other_artist_id, distance_km FROM d QUALIFY rank <= 5"""
