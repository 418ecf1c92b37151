"""Repeated-delivery handling: the same record arriving more than once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def record_columns(df: DataFrame, delivery_cols: Sequence[str]) -> list[str]:
    """Columns that identify a record: all but the delivery columns."""
    return [c for c in df.columns if c not in set(delivery_cols)]


def dedupe_deliveries(df: DataFrame, delivery_col: str = "src_file") -> DataFrame:
    """One row per distinct record (all columns but ``delivery_col``, nulls equal), with
    the smallest ``delivery_col`` it arrived in. Idempotent.

    Whole records are wide, and few arrive twice. So they are shuffled as they are and sorted once after
    that: a task holds one shuffle partition, however large the files are that it reads.
    """
    cols = record_columns(df, [delivery_col])
    copies = Window.partitionBy(*cols).orderBy(F.col(delivery_col).asc_nulls_last())
    # A row number would be planned with a sort of each file part before the shuffle.
    first = F.lag(F.lit(1)).over(copies).isNull()
    return df.withColumn("_first", first).where("_first").select(*df.columns)


def _digest(texts: Sequence[str]) -> Column:
    """128 bits of the SHA-256 of several texts. Each goes in with its length, so that no two lists of
    texts read the same; nulls differ from empty texts."""
    marked = [F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in texts]
    return F.substring(F.unhex(F.sha2(F.concat(*marked), 256)), 1, 16)


def _record_keys(df: DataFrame, columns: Sequence[str], delivery_col: str) -> list[str | Column]:
    """What tells records apart: ``columns`` as they are, and a digest in place of all other texts.

    Texts make up most of a record, so grouping by these keys moves and holds a fraction of it."""
    others = [f for f in df.schema if f.name != delivery_col and f.name not in columns]
    texts = [f.name for f in others if f.dataType == StringType()]
    return [*columns, *(f.name for f in others if f.name not in texts), *([_digest(texts).alias("_texts")] if texts else [])]


def narrow_records(df: DataFrame, columns: Sequence[str], delivery_col: str = "src_file") -> DataFrame:
    """Every row as ``columns`` and what else tells its record apart, without ``delivery_col``."""
    return df.select(*_record_keys(df, columns, delivery_col))


def distinct_records(df: DataFrame, columns: Sequence[str], delivery_col: str = "src_file") -> DataFrame:
    """``columns`` of each distinct record, one row per record as in :func:`dedupe_deliveries`."""
    return narrow_records(df, columns, delivery_col).distinct().select(*columns)


def repeated_deliveries(df: DataFrame, columns: Sequence[str], delivery_col: str = "src_file") -> DataFrame:
    """Records seen two or more times: ``columns`` plus ``copies`` and ``files``."""
    rows = df.select(*_record_keys(df, columns, delivery_col), delivery_col)
    counted = rows.groupBy(*[c for c in rows.columns if c != delivery_col]).agg(
        F.count(F.lit(1)).alias("copies"), F.countDistinct(delivery_col).alias("files")
    )
    return counted.where(F.col("copies") >= 2).select(*columns, "copies", "files")
