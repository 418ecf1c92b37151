"""Approximate and sampling operators with stated error bounds."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_HASH_BITS = 53


def sample_rows(df: DataFrame, fraction: float, seed: int = 0, generated: tuple[str, ...] = ()) -> DataFrame:
    """Keep each row independently with probability ``fraction``, reproducibly.

    The decision is a hash of the seed, the row's values and its number among equal rows, so
    the same seed and input keep the same rows however the input is partitioned or joined.
    Columns in ``generated`` hold ids that depend on the layout and don't count as values.
    """
    values = [F.col(c) for c in df.columns if c not in generated]
    equal = F.row_number().over(Window.partitionBy("_values").orderBy("_values"))
    df = df.withColumn("_values", F.xxhash64(F.lit(int(seed)), *values)).withColumn("_equal", equal)
    h = F.xxhash64("_values", "_equal")
    u = (h.bitwiseAND(F.lit((1 << _HASH_BITS) - 1))).cast("double") / float(1 << _HASH_BITS)
    return df.where(u < F.lit(float(fraction))).drop("_values", "_equal")


def heavy_hitters(df: DataFrame, item_col: str, support: float = 0.01, error: float = 0.001) -> DataFrame:
    """Items holding at least ``support`` of all rows, with approximate counts, in one pass.

    Counts come from Spark's frequent-items sketch, sized so that each is within ``error`` of
    all rows. Reported: items whose estimate reaches ``(support - error) * N``, which includes
    every item at ``support`` and no item below ``support - 2 * error``. Nulls are no item.
    """
    tracked = math.ceil(4 / error)
    most = math.ceil(1 / (support - 2 * error))
    top = df.agg(
        F.expr(f"approx_top_k(`{item_col}`, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("n")
    ).select(F.explode("top").alias("top"), "n")
    return top.where(F.col("top.count") >= F.lit(support - error) * F.col("n")).select(
        F.col("top.item").alias(item_col), F.col("top.count").alias("approx_count")
    )
