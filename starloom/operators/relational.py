"""General relational operators: projection, null-key filters, top-1 per key, surrogate keys
and top-k reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def project_rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Select ``source`` columns under ``target`` names, in the mapping's order."""
    return df.select(*[F.col(src).alias(dst) for dst, src in mapping.items()])


def drop_null_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows whose key columns are all non-null."""
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df if cond is None else df.where(cond)


def add_surrogate_key(df: DataFrame, name: str, start: int | Column = 0) -> DataFrame:
    """Prepend a unique bigint key. Values are unique, not dense or ordered.

    Built from the partition index and the row's position in it, so no data moves and a
    retried task regenerates the same range.
    """
    offset = start if isinstance(start, Column) else F.lit(int(start))
    return df.select((F.monotonically_increasing_id() + offset).alias(name), *df.columns)


class Order:
    """One sort term for ranking: a column, ascending or not, nulls last or first."""

    def __init__(self, col: str | Column, ascending: bool = True, nulls_last: bool = True):
        self.col = F.col(col) if isinstance(col, str) else col
        self.ascending = ascending
        self.nulls_last = nulls_last

    def sort_column(self) -> Column:
        if self.ascending:
            return self.col.asc_nulls_last() if self.nulls_last else self.col.asc_nulls_first()
        return self.col.desc_nulls_last() if self.nulls_last else self.col.desc_nulls_first()


def _as_orders(order: Sequence[str | Order]) -> list[Order]:
    return [o if isinstance(o, Order) else Order(o) for o in order]


def rank_within_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Order], name: str = "rank") -> DataFrame:
    """Number the rows of each key 1, 2, ... by ``order`` (ascending, nulls last by default)."""
    w = Window.partitionBy(*keys).orderBy(*[o.sort_column() for o in _as_orders(order)])
    return df.withColumn(name, F.row_number().over(w))


def _sortable(o: Order) -> list[Column]:
    """Struct fields whose ascending comparison reproduces the requested order."""
    null_flag = o.col.isNull() if o.nulls_last else o.col.isNotNull()
    if o.ascending:
        return [null_flag, o.col]
    # Descending: compare the negated value for numbers. Strings are not supported here.
    return [null_flag, -o.col]


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Order]) -> DataFrame:
    """Keep, for each non-null-or-null key, the whole row that sorts first by ``order``.

    Computed as ``min(struct(order terms, remaining columns))`` per key: a hash aggregate
    with a map-side partial step, so a key holding a large share of the rows is reduced
    inside every map task before the shuffle instead of being sorted in one task. Rows that
    tie on every order term are broken by the remaining columns, so the result is
    deterministic and equals a ``row_number() = 1`` filter whenever the order covers every
    output column.
    """
    orders = _as_orders(order)
    rest = [c for c in df.columns if c not in keys]
    fields = []
    for i, o in enumerate(orders):
        flag, val = _sortable(o)
        fields += [flag.alias(f"_o{i}n"), val.alias(f"_o{i}v")]
    fields += [F.col(c).alias(f"_c_{c}") for c in rest]
    best = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_best"))
    return best.select(*keys, *[F.col(f"_best._c_{c}").alias(c) for c in rest]).select(*df.columns)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a gap-free rank 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge of at most k
    rows per partition, so only ``k`` rows ever meet in one task.
    """
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn(rank_name, F.row_number().over(w).cast("int"))


def dense_index(df: DataFrame, col: str, name: str) -> DataFrame:
    """Number the distinct values of ``col`` 0, 1, 2, ... as ``int`` (e.g. for ML ids).

    Values are numbered inside each partition, then shifted by the sizes of the partitions
    before it; only one row per partition meets in a single task.
    """
    values = df.select(col).distinct().withColumn("_pid", F.spark_partition_id())
    numbered = values.withColumn("_rn", F.row_number().over(Window.partitionBy("_pid").orderBy(col)) - 1)
    sizes = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n")).alias("_off")
    )
    return numbered.join(F.broadcast(offsets), "_pid").select(col, (F.col("_off") + F.col("_rn")).cast("int").alias(name))
