"""Data-quality checks: required columns, declared domains, primary and foreign keys.

Each check is a single aggregation pass (counts per rule are computed side by side and
unpivoted), and key checks pre-aggregate before they shuffle or join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.specs import TableSpec


def _unpivot_counts(df: DataFrame, named: dict[str, Column], id_name: str, value_name: str) -> DataFrame:
    agg = df.agg(*[F.count_if(cond).alias(f"c{i}") for i, cond in enumerate(named.values())])
    labels = list(named)
    stacked = agg.select(
        F.explode(
            F.array(*[F.struct(F.lit(lbl).alias("label"), F.col(f"c{i}").alias("n")) for i, lbl in enumerate(labels)])
        ).alias("s")
    )
    return stacked.select(F.col("s.label").alias(id_name), F.col("s.n").cast("bigint").alias(value_name))


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """column_name, violations: rows where each listed column is null (zero included)."""
    return _unpivot_counts(df, {c: F.col(c).isNull() for c in columns}, "column_name", "violations")


def domain_rules(spec: TableSpec, smallint_columns: Sequence[str] = ()) -> dict[tuple[str, str], Column]:
    """Violation conditions per (column, rule) for a raw table checked against a spec.

    too_wide: UTF-8 bytes above the width. out_of_range: outside the declared integer
    range; ``smallint_columns`` are checked against -32768..32767 whatever the staged
    type. not_a_number: a digits-only id column with other text.
    """
    rules: dict[tuple[str, str], Column] = {}
    small = set(smallint_columns)
    for c in spec.columns:
        col = F.col(c.name)
        if c.kind == "text":
            rules[(c.name, "too_wide")] = F.octet_length(col) > F.lit(c.width)
        elif c.kind == "digits":
            text = col.cast("string")
            digits = text.rlike(r"^[0-9]+\z")
            rules[(c.name, "not_a_number")] = (text != F.lit("")) & ~digits
            if c.name in small:
                value = text.try_cast("decimal(38,0)")
                rules[(c.name, "out_of_range")] = digits & ((value > 32767) | value.isNull())
        elif c.kind == "int":
            lo_hi = (-32768, 32767) if c.name in small else c.int_range
            if lo_hi is not None:
                lo, hi = lo_hi
                rules[(c.name, "out_of_range")] = (col < F.lit(lo)) | (col > F.lit(hi))
    return rules


def check_domains(tables: dict[str, tuple[DataFrame, dict[tuple[str, str], Column]]]) -> DataFrame:
    """table_name, column_name, rule, violations for every rule broken at least once."""
    parts = []
    for table_name, (df, rules) in tables.items():
        named = {f"{c}\u0001{r}": F.coalesce(cond, F.lit(False)) for (c, r), cond in rules.items()}
        counts = _unpivot_counts(df, named, "label", "violations")
        parts.append(
            counts.where(F.col("violations") > 0).select(
                F.lit(table_name).alias("table_name"),
                F.split_part(F.col("label"), F.lit("\u0001"), F.lit(1)).alias("column_name"),
                F.split_part(F.col("label"), F.lit("\u0001"), F.lit(2)).alias("rule"),
                "violations",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_text(c: Column) -> Column:
    """A key value as text; timestamps as 'yyyy-MM-dd HH:mm:ss'."""
    return c.cast("string")


def check_primary_key(tables: dict[str, tuple[DataFrame, Column]]) -> DataFrame:
    """table_name, key_value, row_count for key values that are null or held twice or more."""
    parts = []
    for table_name, (df, key) in tables.items():
        counts = df.groupBy(key.alias("_k")).agg(F.count(F.lit(1)).alias("row_count"))
        bad = counts.where(F.col("_k").isNull() | (F.col("row_count") > 1))
        parts.append(bad.select(F.lit(table_name).alias("table_name"), F.col("_k").alias("key_value"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_foreign_key(references: dict[str, tuple[DataFrame, Column, DataFrame, Column]]) -> DataFrame:
    """fk_column, key_value, row_count for non-null fact keys missing from their dimension.

    ``references``: name -> (fact, fact key as text, dimension, dimension key as text). The
    fact is counted per key first, so the anti-join sees one row per distinct key.
    """
    parts = []
    for fk_name, (fact, fk, dim, pk) in references.items():
        counts = fact.where(fk.isNotNull()).groupBy(fk.alias("_k")).agg(F.count(F.lit(1)).alias("row_count"))
        keys = dim.select(pk.alias("_k")).where(F.col("_k").isNotNull()).distinct()
        missing = counts.join(keys, "_k", "left_anti")
        parts.append(missing.select(F.lit(fk_name).alias("fk_column"), F.col("_k").alias("key_value"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
