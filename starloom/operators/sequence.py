"""Ordered operations within a key (quick successors, gap-based sessions, runs) that stay parallel
when one key holds a large share of the rows.

A plain ``Window.partitionBy(key)`` sorts all of a key's rows in one task. Here rows are
first split into (key, time bucket) partitions, where the work on records happens; only
one summary row per non-empty bucket (or per local session) then crosses buckets, and
there are far fewer of those than records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.time import epoch_millis_to_timestamp

DEFAULT_BUCKET_MS = 3_600_000
SLICE_MS = 60_000


def _bucket(time_col: str, bucket_ms: int) -> Column:
    return F.floor(F.col(time_col) / F.lit(bucket_ms)).cast("bigint")


def followed_within(
    df: DataFrame, key: str, order: Sequence[str], within_ms: int, bucket_ms: int = DEFAULT_BUCKET_MS
) -> DataFrame:
    """Add ``followed``: whether the key's next row by ``order`` (ascending, nulls last; the first
    column is a millisecond time) comes less than ``within_ms`` later.

    A null key groups like any other value; rows with a null time are never followed. Rows from
    the first ``within_ms`` of a bucket are also seen by the bucket before, so each bucket
    answers for its own rows without a join. ``within_ms`` must not exceed ``bucket_ms``.
    """
    if within_ms > bucket_ms:
        raise ValueError("within_ms must not exceed bucket_ms")
    time_col = order[0]
    early = F.pmod(F.col(time_col), F.lit(bucket_ms)) < F.lit(within_ms)
    seen = df.withColumn("_ahead", F.explode(F.when(early, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))))
    rows = seen.withColumn("_bkt", _bucket(time_col, bucket_ms) - F.col("_ahead"))
    w = Window.partitionBy(key, "_bkt").orderBy(*[F.col(c).asc_nulls_last() for c in order])
    soon = F.lead(time_col).over(w) - F.col(time_col) < F.lit(within_ms)
    return rows.withColumn("followed", F.coalesce(soon, F.lit(False))).where(F.col("_ahead") == 0).drop("_ahead", "_bkt")


def session_pieces(df: DataFrame, key: str, time_col: str, gap_ms: int, distinct_col: str | None = None) -> DataFrame:
    """Rows summed up per key and stretch of ``gap_ms``: ``first_ts``, ``last_ts`` and ``events``.

    Rows within one stretch are never more than ``gap_ms`` apart, so a piece lies in one session.
    Pieces of different parts of the rows can be put together in any order. Rows with a null key
    or time are ignored. With ``distinct_col`` there is a piece per value of that column.
    """
    rows = df.where(F.col(key).isNotNull() & F.col(time_col).isNotNull())
    stretch = _bucket(time_col, max(1, gap_ms)).alias("stretch")
    return (
        rows.groupBy(key, stretch, *([distinct_col] if distinct_col else []))
        .agg(F.min(time_col).alias("first_ts"), F.max(time_col).alias("last_ts"), F.count(F.lit(1)).alias("events"))
        .drop("stretch")
    )


def joined_sessions(pieces: DataFrame, key: str, gap_ms: int, distinct_col: str | None = None) -> DataFrame:
    """Sessions from :func:`session_pieces`: a piece continues the session when it starts within
    the gap of the latest end before it. For the output see :func:`gap_sessions`."""
    w = Window.partitionBy(key).orderBy("first_ts", "last_ts")
    reach = F.max("last_ts").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(reach.isNull() | (F.col("first_ts") - reach > F.lit(gap_ms)), 1).otherwise(0)
    numbered = pieces.withColumn("_starts", starts).withColumn(
        "session_no", F.sum("_starts").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int")
    )
    distinct = [F.countDistinct(distinct_col).alias("distinct_values")] if distinct_col else []
    return numbered.groupBy(key, "session_no").agg(
        F.min("first_ts").alias("start_ts"), F.max("last_ts").alias("end_ts"), F.sum("events").alias("events"), *distinct
    )


def gap_sessions(df: DataFrame, key: str, time_col: str, gap_ms: int, distinct_col: str | None = None) -> DataFrame:
    """Split each key's rows into sessions wherever consecutive times differ by more than
    ``gap_ms`` (equal times never split).

    Output: key, ``session_no`` (1, 2, ... in time order), ``start_ts``, ``end_ts``,
    ``events`` and, when ``distinct_col`` is given, ``distinct_values`` (distinct non-null
    values of that column inside the session). Rows with a null key or time are ignored.

    Rows are summed up before they are shuffled; only the sums are put in order per key.
    """
    return joined_sessions(session_pieces(df, key, time_col, gap_ms, distinct_col), key, gap_ms, distinct_col)


def value_runs(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value: str,
    counted: Column,
    bucket_ms: int = DEFAULT_BUCKET_MS,
) -> DataFrame:
    """Unbroken runs of equal ``value`` in each key's rows by ``order`` (ascending, nulls last; the
    first column is a millisecond time).

    Output: key, ``run_no`` (1, 2, ...), the value, ``start_ts``, ``next_start_ts`` (null for
    the last run) and ``counted``, the run's rows for which that condition holds. Rows with a
    null time are ignored. Runs are found inside (key, time bucket) partitions and then joined
    up per key.
    """
    time_col = order[0]
    rows = df.where(F.col(time_col).isNotNull()).withColumns({"_bkt": _bucket(time_col, bucket_ms), "_hit": counted})
    upto = (Window.unboundedPreceding, Window.currentRow)

    def numbered(frame: DataFrame, w, name: str) -> DataFrame:
        same = F.col(value).eqNullSafe(F.lag(value).over(w)) & (F.row_number().over(w) > 1)
        starts = frame.withColumn("_starts", F.when(same, 0).otherwise(1))
        return starts.withColumn(name, F.sum("_starts").over(w.rowsBetween(*upto)))

    pieces = (
        numbered(rows, Window.partitionBy(key, "_bkt").orderBy(*[F.col(c).asc_nulls_last() for c in order]), "_piece")
        .groupBy(key, "_bkt", "_piece", value)
        .agg(F.min(time_col).alias("_start"), F.count_if("_hit").alias("_hits"))
    )
    runs = (
        numbered(pieces, Window.partitionBy(key).orderBy("_bkt", "_piece"), "run_no")
        .groupBy(key, "run_no", value)
        .agg(F.min("_start").alias("start_ts"), F.sum("_hits").alias("counted"))
    )
    following = F.lead("start_ts").over(Window.partitionBy(key).orderBy("run_no"))
    return runs.select(key, F.col("run_no").cast("int"), value, "start_ts", following.alias("next_start_ts"), "counted")


def peak_overlap_per_day(intervals: DataFrame, start_col: str = "start_ts", end_col: str = "end_ts") -> DataFrame:
    """For each UTC date some interval overlaps: ``day`` and ``peak``, the largest number of
    intervals open at one instant of that date. Intervals are closed ``[start, end]`` in
    epoch milliseconds, so one ending at the instant another starts overlaps it.

    Within a date, starts count +1 and the instants just after ends -1. These changes are
    summed per instant and run up inside slices of a minute, then over the slices, so no task
    sorts all intervals of a date. Intervals
    carried over from earlier dates are counted by a running sum over per-date deltas; that
    sum runs over distinct calendar dates only, whose number does not grow with the data.
    """
    iv = intervals.where(F.col(start_col).isNotNull() & F.col(end_col).isNotNull()).select(
        F.col(start_col).alias("s"), F.col(end_col).alias("e")
    )
    iv = iv.withColumns(
        {"sd": epoch_millis_to_timestamp("s").cast("date"), "ed": epoch_millis_to_timestamp("e").cast("date")}
    )
    # Open at the start of date d: started before d and ending on d or later.
    deltas = iv.where(F.col("ed") > F.col("sd")).select(
        F.explode(
            F.array(
                F.struct(F.date_add("sd", 1).alias("d"), F.lit(1).alias("delta")),
                F.struct(F.date_add("ed", 1).alias("d"), F.lit(-1).alias("delta")),
            )
        ).alias("x")
    ).select("x.d", "x.delta")
    per_date = deltas.groupBy("d").agg(F.sum("delta").alias("delta"))
    wd = Window.orderBy("d")
    carried = per_date.select(
        "d",
        F.sum("delta").over(wd.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("carry_in"),
        F.lead("d").over(wd).alias("next_d"),
    )
    carry = carried.where(F.col("carry_in") > 0).select(
        F.explode(F.sequence("d", F.date_sub("next_d", 1))).alias("d"), "carry_in"
    )
    events = iv.select(
        F.explode(
            F.array(
                F.struct(F.col("sd").alias("d"), F.col("s").alias("t"), F.lit(1).alias("delta")),
                F.struct(F.col("ed").alias("d"), (F.col("e") + 1).alias("t"), F.lit(-1).alias("delta")),
            )
        ).alias("x")
    ).select("x.d", "x.t", "x.delta")
    instants = events.groupBy("d", "t").agg(F.sum("delta").alias("delta")).withColumn("slice", _bucket("t", SLICE_MS))
    in_slice = Window.partitionBy("d", "slice").orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    slices = (
        instants.withColumn("run", F.sum("delta").over(in_slice))
        .groupBy("d", "slice")
        .agg(F.sum("delta").alias("delta"), F.max("run").alias("highest"))
    )
    earlier = Window.partitionBy("d").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    highest = F.coalesce(F.sum("delta").over(earlier), F.lit(0)) + F.col("highest")
    in_day = slices.select("d", highest.alias("run")).groupBy("d").agg(F.max("run").alias("max_run"))
    both = in_day.join(carry, "d", "full")
    peak = F.coalesce("carry_in", F.lit(0)) + F.greatest(F.lit(0), F.coalesce("max_run", F.lit(0)))
    return both.select(F.col("d").alias("day"), peak.cast("bigint").alias("peak"))


def steps_reached(
    df: DataFrame, keys: Sequence[str], time_col: str, order: Sequence[str], steps: int, within_ms: int
) -> DataFrame:
    """Rows that complete steps 1 to ``step`` of a path in order, each row strictly after the one before
    by ``time_col`` and ``order``, the last at most ``within_ms`` after the first.

    ``df`` has an integer column ``step``. Each row also counts in the stretch of ``within_ms`` before its
    own, so a path lies whole in the stretch where it begins, and long keys are split. A path found in
    two stretches gives its rows twice.
    """
    rows = df.withColumn("_bkt", F.explode(F.array(_bucket(time_col, within_ms), _bucket(time_col, within_ms) - 1)))
    # Of rows at one place, later steps come first, so that none follows another.
    w = Window.partitionBy(*keys, "_bkt").orderBy(time_col, *order, F.desc("step")).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_begun", F.when(F.col("step") == 1, F.col(time_col)))
    for step in range(2, steps + 1):
        # The latest beginning leaves the most time.
        begun = F.max(F.when(F.col("step") == step - 1, F.col("_begun"))).over(w)
        rows = rows.withColumn("_begun", F.when(F.col("step") == step, begun).otherwise(F.col("_begun")))
    return rows.where(F.col(time_col) - F.col("_begun") <= within_ms).drop("_bkt", "_begun")


def latest_before(
    df: DataFrame, key: str, time_col: str, order: Sequence[Column], value: Column, name: str, bucket_ms: int = DEFAULT_BUCKET_MS
) -> DataFrame:
    """Add the latest non-null ``value`` of the key's earlier rows by ``time_col`` and ``order``.

    Found inside (key, time bucket) partitions first; only one row per bucket carries its last value
    over to later ones.
    """
    rows = df.withColumns({"_bkt": _bucket(time_col, bucket_ms), "_value": value})
    w = Window.partitionBy(key, "_bkt").orderBy(time_col, *order)
    rows = rows.withColumns({
        "_own": F.last("_value", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)),
        "_place": F.when(F.col("_value").isNotNull(), F.row_number().over(w)),
    })
    ends = rows.where("_place IS NOT NULL").groupBy(key, "_bkt").agg(F.max_by("_value", "_place").alias("_end"))
    buckets = rows.select(key, "_bkt").distinct().join(ends, [key, "_bkt"], "left")
    earlier = Window.partitionBy(key).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    carried = buckets.select(key, "_bkt", F.last("_end", ignorenulls=True).over(earlier).alias("_carried"))
    return rows.join(carried, [key, "_bkt"]).withColumn(name, F.coalesce("_own", "_carried")).drop(
        "_bkt", "_value", "_own", "_place", "_carried"
    )
