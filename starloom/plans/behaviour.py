"""How listeners behave over time: funnels, audiences, stay until cancellation, unusual hours,
feedback on songs, paths to an upgrade, and what follows for artists: royalties and neighbours.

Times that a client wrote in seconds are read as such wherever calendar time matters.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.time import epoch_millis_to_timestamp, event_millis, utc_date
from starloom.operators.dedupe import distinct_records
from starloom.operators.nearest import nearest_neighbours
from starloom.operators.sequence import latest_before, steps_reached
from starloom.plans.activity import CHURN_PAGE, HOUR_MS, SONG_PAGE

DAY_MS = 86_400_000
FUNNELS = {
    "upgrade": ("Roll Advert", "Upgrade", "Submit Upgrade"),
    "downgrade": ("Downgrade", "Submit Downgrade"),
    "registration": ("Register", "Submit Registration"),
    "cancellation": ("Cancel", "Cancellation Confirmation"),
}
FUNNEL_MS = 1_800_000


def _timed_listeners(log: DataFrame) -> DataFrame:
    return log.where("ts IS NOT NULL AND userId <> ''").withColumn("time", event_millis("ts"))


def conversion_funnels(log: DataFrame, funnels: Mapping[str, Sequence[str]] = FUNNELS, within_ms: int = FUNNEL_MS) -> DataFrame:
    """Per funnel and step: the step's page and how many sessions reach it.

    Repeated deliveries need no removal, since equal records can't follow one another."""
    spark = log.sparkSession
    steps = spark.createDataFrame(
        [(f, i, page) for f, pages in funnels.items() for i, page in enumerate(pages, 1)], "funnel string, step int, page string"
    )
    pages = sorted({p for pages in funnels.values() for p in pages})
    # The literal list reaches the scan; the join then names funnel and step.
    rows = log.where(F.col("ts").isNotNull() & F.col("page").isin(pages)).select("sessionId", "ts", "itemInSession", "page")
    reached = steps_reached(
        rows.join(F.broadcast(steps), "page"), ["sessionId", "funnel"], "ts", ["itemInSession"], max(map(len, funnels.values())), within_ms
    )
    counts = reached.groupBy("funnel", "step").agg(F.countDistinct("sessionId").alias("sessions"))
    return steps.join(counts, ["funnel", "step"], "left").select("funnel", "step", "page", F.coalesce("sessions", F.lit(0)).alias("sessions"))


# Audiences ----------------------------------------------------------------------------------

#: Sketches of 2^14 counters: a standard error below 1%, and at most some 16 kB for a date.
SKETCH_BITS = 14


def add_audience(log: DataFrame, folder: str) -> None:
    """Add a sketch of each date's listeners to the summaries in ``folder``.

    Records that arrive late add a further sketch to their own date; sketches of a date are merged
    when read, so what is there is never rewritten. Adding a record twice changes nothing."""
    days = _timed_listeners(log).groupBy(utc_date("time").alias("activity_date"))
    days.agg(F.hll_sketch_agg("userId", SKETCH_BITS).alias("listeners")).write.mode("append").parquet(folder)


def rolling_listeners(spark: SparkSession, folder: str, periods: Sequence[int] = (1, 7, 28)) -> DataFrame:
    """For each date with records: listeners of the periods of so many days that end with it, from the
    stored summaries alone. Returns activity_date and ``listeners_<days>d``."""
    stored = spark.read.parquet(folder)
    dates = stored.groupBy("activity_date").agg(F.hll_union_agg("listeners").alias("listeners"))
    ends = F.explode(F.sequence(F.lit(0), F.lit(max(periods) - 1))).alias("back")
    spread = dates.select("*", ends).select(F.date_add("activity_date", F.col("back")).alias("activity_date"), "back", "listeners")
    reports = [
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("back") < n, F.col("listeners")))).cast("double").alias(f"listeners_{n}d")
        for n in periods
    ]
    return spread.join(dates.select("activity_date"), "activity_date", "left_semi").groupBy("activity_date").agg(*reports)


# Stay until cancellation ----------------------------------------------------------------------


def cancellation_survival(log: DataFrame) -> DataFrame:
    """Kaplan-Meier curves of how long listeners stay, by the level they started on.

    Whoever has not cancelled counts as at risk up to the end of the log. One row per level and number
    of days after which someone cancelled: at_risk, cancelled and the share that stays longer."""
    rows = _timed_listeners(log)
    first_exit = F.min(F.when(F.col("page") == CHURN_PAGE, F.col("time")))
    stays = rows.groupBy("userId").agg(F.min(F.struct("time", "level")).alias("first"), first_exit.alias("exit"))
    log_end = rows.agg(F.max("time").alias("log_end"))
    days = F.floor((F.coalesce("exit", "log_end") - F.col("first.time")) / DAY_MS).cast("bigint")
    per_day = (
        stays.join(F.broadcast(log_end))
        .groupBy(F.col("first.level").alias("level"), days.alias("day"))
        .agg(F.count("*").alias("left"), F.count("exit").alias("cancelled"))
    )
    # From here on there is one row per day of the log.
    at_risk = F.sum("left").over(Window.partitionBy("level").orderBy(F.desc("day")))
    stay = F.product(1 - F.col("cancelled") / F.col("at_risk")).over(Window.partitionBy("level").orderBy("day"))
    curve = per_day.withColumn("at_risk", at_risk).where("cancelled > 0")
    return curve.select("level", "day", "at_risk", "cancelled", stay.alias("survival"))


# Unusual hours --------------------------------------------------------------------------------

HOURS_PER_WEEK = 168


def unusual_traffic_hours(log: DataFrame, times_spread: float = 5.0) -> DataFrame:
    """Hours whose records lie more than ``times_spread`` usual deviations from the median of the same
    hour of the week. Medians, unlike means, don't follow the very hours that are looked for.

    Returns hour_start, records, expected and deviation."""
    rows = distinct_records(log, ["ts"]).where(F.col("ts").isNotNull())
    hourly = rows.groupBy(F.floor(event_millis("ts") / HOUR_MS).alias("h")).agg(F.count("*").alias("records"))
    # From here on there is one row per hour.
    span = hourly.agg(F.min("h").alias("first"), F.max("h").alias("last")).where("first IS NOT NULL")
    grid = span.select(F.explode(F.sequence("first", "last")).alias("h")).join(hourly, "h", "left").na.fill(0, ["records"])
    same_hour = Window.partitionBy(F.pmod("h", F.lit(HOURS_PER_WEEK)))
    usual = grid.withColumn("expected", F.median("records").over(same_hour)).withColumn("off", F.col("records") - F.col("expected"))
    judged = usual.withColumn("spread", F.greatest(F.median(F.abs("off")).over(same_hour), F.lit(1.0)))
    return judged.where(F.abs("off") > times_spread * F.col("spread")).select(
        epoch_millis_to_timestamp(F.col("h") * HOUR_MS).alias("hour_start"), "records", "expected", (F.col("off") / F.col("spread")).alias("deviation")
    )


# Feedback and royalties -----------------------------------------------------------------------

FEEDBACK = {"Thumbs Up": "thumbs_up", "Thumbs Down": "thumbs_down", "Add to Playlist": "playlist_adds"}


def song_feedback(log: DataFrame) -> DataFrame:
    """Per reported song and artist: plays, and the thumbs and playlist additions given while the song was
    the session's latest. Feedback before a session's first play is left out."""
    rows = distinct_records(log, ["sessionId", "ts", "itemInSession", "page", "song", "artist"]).where(F.col("ts").isNotNull() & F.col("page").isin(SONG_PAGE, *FEEDBACK))
    is_play = F.col("page") == SONG_PAGE
    # Among plays at one place the smallest song comes last; feedback there comes before all of them.
    order = [F.col("itemInSession"), is_play, F.col("song").desc_nulls_first(), F.col("artist").desc_nulls_first()]
    heard = latest_before(rows, "sessionId", "ts", order, F.when(is_play, F.struct("song", "artist")), "heard")
    song = F.when(is_play, F.struct("song", "artist")).otherwise(F.col("heard"))
    given = heard.select("page", song.alias("about")).where("about IS NOT NULL")
    counts = [F.count_if(F.col("page") == page).alias(name) for page, name in {SONG_PAGE: "plays", **FEEDBACK}.items()]
    return given.groupBy("about.song", "about.artist").agg(*counts)


def artist_payouts(songplays: DataFrame) -> DataFrame:
    """Monthly royalties: every paying listener's unit, shared among artists by the listener's plays.

    Returns month, artist_id, plays, listeners and payout."""
    plays = songplays.where("level = 'paid' AND user_id IS NOT NULL AND start_time IS NOT NULL")
    month = F.trunc(utc_date(event_millis("start_time")), "month").alias("month")
    shares = plays.groupBy(month, "user_id", "artist_id").agg(F.count("*").alias("plays"))
    total = F.sum("plays").over(Window.partitionBy("month", "user_id"))
    return (
        shares.withColumn("share", F.col("plays") / total)
        .groupBy("month", "artist_id")
        .agg(F.sum("plays").alias("plays"), F.count("*").alias("listeners"), F.sum("share").alias("payout"))
    )


# Paths and places -----------------------------------------------------------------------------

UPGRADE_PAGE = "Submit Upgrade"
#: More pages than any client has; their moves are solved as one system of equations.
MAX_PAGES = 2000


def upgrade_paths(log: DataFrame, goal: str = UPGRADE_PAGE) -> DataFrame:
    """Per page: visits, and the chance that a session now on it comes to ``goal`` before it ends.

    Sessions are taken as an absorbing Markov chain over pages. The log is summed up to one count per
    pair of pages; only these reach the driver."""
    rows = distinct_records(log, ["sessionId", "ts", "itemInSession", "page"]).where("ts IS NOT NULL")
    moves = latest_before(rows, "sessionId", "ts", [F.col("itemInSession"), F.col("page")], F.struct("page"), "before")
    counts = moves.groupBy(F.col("before.page").alias("start"), "page", F.col("before").isNull().alias("first")).agg(F.count("*").alias("n"))
    found = counts.limit(MAX_PAGES**2 + 1).collect()
    pages = {page: i for i, page in enumerate(dict.fromkeys(r.page for r in found))}
    if len(pages) > MAX_PAGES:
        raise ValueError(f"the log has more than {MAX_PAGES} different pages")
    visits, chance = np.zeros(len(pages)), np.zeros((len(pages), len(pages)))
    for r in found:
        visits[pages[r.page]] += r.n
        if not r.first:
            chance[pages[r.start], pages[r.page]] += r.n
    chance /= visits[:, None]
    reached = np.zeros(len(pages))
    if goal in pages:
        chance[pages[goal]] = 0
        reached[pages[goal]] = 1
    solved = np.linalg.solve(np.eye(len(pages)) - chance, reached) if pages else reached
    result = [(page, int(visits[i]), float(min(max(solved[i], 0.0), 1.0))) for page, i in pages.items()]
    return log.sparkSession.createDataFrame(result, "page string, visits bigint, upgrade_chance double")


def nearest_artists(song_catalog: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` artists based nearest to each artist: artist_id, rank, other_artist_id, distance_km.

    An artist's records can disagree on the place; the smallest latitude, then longitude, counts."""
    placed = song_catalog.where("artist_latitude BETWEEN -90 AND 90 AND artist_longitude BETWEEN -180 AND 180 AND artist_id IS NOT NULL")
    homes = placed.groupBy(F.col("artist_id").alias("id")).agg(
        F.min(F.struct(F.col("artist_latitude").alias("lat"), F.col("artist_longitude").alias("lon"))).alias("home")
    )
    near = nearest_neighbours(homes.select("id", "home.lat", "home.lon"), k)
    return near.withColumnsRenamed({"id": "artist_id", "other_id": "other_artist_id"})
