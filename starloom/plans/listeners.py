"""Listener graphs and models: artist communities and centrality from shared listeners,
churn scoring, song recommendations, behaviour segments and a traffic forecast.

All of them derive their inputs with DataFrame jobs; models are Spark ML estimators that
train and score on executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.time import epoch_millis_to_timestamp, event_millis
from starloom.operators.graph import SharedGroups, connected_components, linking_pairs, pagerank
from starloom.operators.recommend import best_unknown
from starloom.operators.relational import dense_index
from starloom.plans import activity
from starloom.session import shared_dir

SONG_PAGE = "NextSong"


def _listener_artists(songplays: DataFrame) -> DataFrame:
    """Who played whom: each known listener with each artist once, read many times after."""
    shared_dir(songplays.sparkSession)
    return songplays.where(F.col("user_id").isNotNull()).select("user_id", "artist_id").distinct().checkpoint()


def artist_coplay_components(songplays: DataFrame, min_listeners: int = 3) -> DataFrame:
    """Connected components of artists linked by at least ``min_listeners`` shared listeners;
    each artist is labelled with the smallest artist_id of its component."""
    plays = _listener_artists(songplays)
    strong = linking_pairs(plays, "user_id", "artist_id", min_listeners)
    labels = connected_components(plays.select(F.col("artist_id").alias("id")), strong)
    return labels.select(F.col("id").alias("artist_id"), "component")


def artist_listener_rank(songplays: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank over artists, stepping to another artist in proportion to shared listeners.

    The listeners themselves stand for the edges: one who plays everything links all artists."""
    plays = _listener_artists(songplays)
    # Numbers are given once, so that ranking and mapping back agree.
    numbers = dense_index(plays, "artist_id", "id").checkpoint()
    members = plays.join(numbers, "artist_id").select(F.col("user_id").alias("group"), "id")
    ranks = pagerank(numbers.select("id"), SharedGroups(members), damping=damping)
    return ranks.join(numbers, "id").select("artist_id", "rank")


# Churn --------------------------------------------------------------------------------------

CHURN_FEATURES = (
    "records", "plays", "sessions", "active_days", "thumbs_up", "thumbs_down", "add_friend",
    "add_playlist", "downgrade_views", "upgrade_views", "errors", "adverts", "help_views",
    "paid_share", "plays_per_session", "span_days", "thumbs_down_share", "advert_share",
)


def listener_features(records: DataFrame) -> DataFrame:
    """Per listener activity features from their log records."""
    page = F.col("page")

    def n(p: str):
        return F.count_if(page == F.lit(p))

    per_user = records.groupBy(F.col("userId").alias("user_id")).agg(
        F.count(F.lit(1)).cast("double").alias("records"),
        n(SONG_PAGE).cast("double").alias("plays"),
        F.countDistinct("sessionId").cast("double").alias("sessions"),
        F.countDistinct(F.when(F.col("ts").isNotNull(), epoch_millis_to_timestamp("ts").cast("date"))).cast("double").alias("active_days"),
        n("Thumbs Up").cast("double").alias("thumbs_up"),
        n("Thumbs Down").cast("double").alias("thumbs_down"),
        n("Add Friend").cast("double").alias("add_friend"),
        n("Add to Playlist").cast("double").alias("add_playlist"),
        n("Downgrade").cast("double").alias("downgrade_views"),
        n("Upgrade").cast("double").alias("upgrade_views"),
        n("Error").cast("double").alias("errors"),
        n("Roll Advert").cast("double").alias("adverts"),
        n("Help").cast("double").alias("help_views"),
        F.avg(F.when(F.col("level") == "paid", 1.0).otherwise(0.0)).alias("paid_share"),
        ((F.max("ts") - F.min("ts")) / F.lit(86_400_000.0)).alias("span_days"),
    )
    return per_user.select(
        "*",
        (F.col("plays") / F.greatest(F.col("sessions"), F.lit(1.0))).alias("plays_per_session"),
        (F.col("thumbs_down") / F.greatest(F.col("records"), F.lit(1.0))).alias("thumbs_down_share"),
        (F.col("adverts") / F.greatest(F.col("records"), F.lit(1.0))).alias("advert_share"),
    ).na.fill(0.0)


def churn_model(log: DataFrame) -> DataFrame:
    """Churn probability per known listener from a logistic regression trained on who
    cancelled, using only activity before cancellation (and never the cancel pages).

    L-BFGS on the same data gives the same coefficients, so scores are reproducible."""
    users = log.where(F.col("userId").isNotNull() & (F.col("userId") != "")).select(
        F.col("userId").alias("user_id")
    ).distinct()
    churned = activity.churned_users(log).select("user_id", F.lit(1).alias("churned"))
    features = listener_features(activity.churn_features_window(log))
    data = (
        users.join(features, "user_id", "left")
        .join(churned, "user_id", "left")
        .na.fill(0.0, list(CHURN_FEATURES))
        .withColumn("churned", F.coalesce("churned", F.lit(0)).cast("int"))
        .withColumn("label", F.col("churned").cast("double"))
    )
    # Balancing, scaling, fitting and scoring all read these rows.
    shared_dir(log.sparkSession)
    data = data.checkpoint()
    stages = [
        VectorAssembler(inputCols=list(CHURN_FEATURES), outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", regParam=0.01, maxIter=200),
    ]
    positives = data.agg(F.avg("label")).first()[0] or 0.0
    # Balance the classes so a rare outcome still shapes the fit.
    w_pos = 0.5 / positives if positives > 0 else 1.0
    w_neg = 0.5 / (1.0 - positives) if positives < 1 else 1.0
    data = data.withColumn("weight", F.when(F.col("label") == 1.0, w_pos).otherwise(w_neg))
    model = Pipeline(stages=stages).fit(data)
    scored = model.transform(data)
    return scored.select(
        "user_id", "churned", vector_to_array("probability")[1].alias("churn_probability")
    )


# Recommendations ----------------------------------------------------------------------------


def song_recommendations(songplays: DataFrame, k: int = 10, rank: int = 16, seed: int = 7) -> DataFrame:
    """Ten songs per known listener they have not played, by implicit-feedback ALS on play
    counts: user_id, rank, song_id, score."""
    # Numbering, training and mapping back all read these rows, and numbers are given once.
    shared_dir(songplays.sparkSession)
    counts = songplays.where(F.col("user_id").isNotNull()).groupBy("user_id", "song_id").agg(
        F.count(F.lit(1)).cast("float").alias("plays")
    ).checkpoint()
    song_index = dense_index(counts, "song_id", "item").checkpoint()
    user_index = dense_index(counts, "user_id", "user").checkpoint()
    ratings = counts.join(song_index, "song_id").join(user_index, "user_id").select("user", "item", "plays").checkpoint()
    als = ALS(userCol="user", itemCol="item", ratingCol="plays", implicitPrefs=True, rank=rank,
              maxIter=10, regParam=0.05, alpha=10.0, seed=seed, coldStartStrategy="drop")
    model = als.fit(ratings)
    unheard = best_unknown(model.userFactors, model.itemFactors, ratings.select("user", "item"), k)
    w = Window.partitionBy("user").orderBy(F.col("score").desc(), F.col("item"))
    top = unheard.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return top.join(song_index, "item").join(user_index, "user").select("user_id", "rank", "song_id", "score")


# Segments -----------------------------------------------------------------------------------

SEGMENT_FEATURES = ("plays", "sessions", "plays_per_session", "skip_share", "paid_share", "thumbs_up_share", "active_days")


def listener_segments(log: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Behaviour segments of known listeners by k-means on standardized activity features
    (plays, sessions, plays per session, skip share, paid share, thumbs-up share, active
    days): user_id, segment and the features."""
    rows = activity.dedupe_log_records(log).where(F.col("userId").isNotNull() & (F.col("userId") != ""))
    base = listener_features(rows)
    skips = activity.skip_rate_by_user(log)
    feats = base.join(skips, "user_id", "left").select(
        "user_id", "plays", "sessions", "plays_per_session",
        F.coalesce("skip_share", F.lit(0.0)).alias("skip_share"), "paid_share",
        (F.col("thumbs_up") / F.greatest(F.col("records"), F.lit(1.0))).alias("thumbs_up_share"), "active_days",
    )
    # Scaling, clustering and labelling all read these rows, several times.
    shared_dir(log.sparkSession)
    feats = feats.checkpoint()
    stages = [
        VectorAssembler(inputCols=list(SEGMENT_FEATURES), outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed),
    ]
    model = Pipeline(stages=stages).fit(feats)
    return model.transform(feats).select("user_id", F.col("segment").cast("int"), *SEGMENT_FEATURES)


# Forecast -----------------------------------------------------------------------------------

HOURS_PER_WEEK = 168


def traffic_forecast(songplays: DataFrame, horizon_hours: int = HOURS_PER_WEEK) -> DataFrame:
    """Hourly plays for the ``horizon_hours`` after the last played hour: the mean of the
    same hour of the week over the whole history, from the first played hour on (hours without
    plays since then count as zero). Times written in seconds are read as such. Output:
    hour_start, forecast_plays."""
    hourly = (
        songplays.where(F.col("start_time").isNotNull())
        .select(F.floor(event_millis("start_time") / 3_600_000).cast("bigint").alias("h"))
        .groupBy("h")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    last = hourly.agg(F.min("h").alias("first"), F.max("h").alias("last")).where("last IS NOT NULL")
    grid = last.select(F.explode(F.sequence("first", "last")).alias("h"))
    history = grid.join(hourly, "h", "left").select("h", F.coalesce("plays", F.lit(0)).alias("plays"))
    # 1970-01-01 was a Thursday; hour-of-week counted from Monday 00:00.
    how = ((F.col("h") + F.lit(72)) % F.lit(HOURS_PER_WEEK)).cast("int")
    profile = history.groupBy(how.alias("how")).agg(F.avg("plays").alias("forecast_plays"))
    future = last.select(F.explode(F.sequence(F.col("last") + 1, F.col("last") + F.lit(horizon_hours))).alias("h"))
    out = future.withColumn("how", how).join(profile, "how", "left")
    return out.select(
        epoch_millis_to_timestamp(F.col("h") * F.lit(3_600_000)).alias("hour_start"),
        F.coalesce("forecast_plays", F.lit(0.0)).alias("forecast_plays"),
    )
