"""Warehouse tables: create, drop, append, distribute, sort and replicate.

Tables are Parquet tables in a catalog database. Fact-like tables with a distribution key
(``songplays``, ``time``) are bucketed on it and sorted within buckets; dimensions are
range-partitioned and sorted on their sort key so Parquet min/max statistics skip files.
Rows added are the table's row count after the append minus before; Parquet answers those
counts from file footers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.session import new_run_dir
from starloom.specs import ALL_SPECS, TableSpec


def qualified(database: str, spec: TableSpec | str) -> str:
    name = spec if isinstance(spec, str) else spec.name
    return f"`{database}`.`{name}`"


BUCKETS_SETTING = "starloom.buckets"


def default_buckets(spark: SparkSession) -> int:
    """Bucket count for distributed tables: the ``starloom.buckets`` setting when present,
    else the session's shuffle partition count.

    Each bucket is written as one file per append, so on large data set it to about the
    table size divided by the file size wanted (e.g. 1 GB): 100 TB of facts wants tens of
    thousands of buckets, not the 200 shuffle partitions a session starts with.
    """
    configured = spark.conf.get(BUCKETS_SETTING, None)
    if configured:
        return int(configured)
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_tables(
    spark: SparkSession,
    database: str,
    specs: Sequence[TableSpec] = ALL_SPECS,
    buckets: int | None = None,
    location_root: str | None = None,
) -> None:
    """Create empty tables in spec order (staging, dimensions, then the fact).

    Each table's files live in a new folder under ``location_root`` (by default a new
    folder under the shared folder), so the catalog entry can later be dropped without
    deleting data that an earlier run wrote.
    """
    n = buckets or default_buckets(spark)
    root = location_root or new_run_dir(spark, f"tables_{database}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for spec in specs:
        layout = ""
        if spec.distribute_by:
            sort = f" SORTED BY ({', '.join(spec.sort_by)})" if spec.sort_by else ""
            layout = f" CLUSTERED BY ({', '.join(spec.distribute_by)}){sort} INTO {n} BUCKETS"
        spark.sql(
            f"CREATE TABLE {qualified(database, spec)} ({spec.ddl()}) USING parquet{layout} "
            f"LOCATION '{root}/{spec.name}'"
        )


def drop_tables(spark: SparkSession, database: str, specs: Sequence[TableSpec] = ALL_SPECS) -> None:
    """Remove the tables from the catalog if present, the fact before the dimensions.

    Tables made here are external, so their files stay where they are; a managed table
    (whose files the drop would delete) is refused.
    """
    for spec in reversed(list(specs)):
        drop_table_entry(spark, database, spec.name)


def drop_table_entry(spark: SparkSession, database: str, name: str) -> None:
    """Drop an external table's catalog entry, leaving its files."""
    if not spark.catalog.tableExists(f"{database}.{name}"):
        return
    kind = spark.catalog.getTable(f"{database}.{name}").tableType
    if kind != "EXTERNAL":
        raise RuntimeError(f"{database}.{name} is a {kind} table; dropping it would delete its files")
    spark.sql(f"DROP TABLE {qualified(database, name)}")


def table_rows(spark: SparkSession, database: str, name: str) -> int:
    """Rows in a table (0 when it does not exist). Parquet answers a bare count from file
    footers, without reading column data."""
    if not spark.catalog.tableExists(f"{database}.{name}"):
        return 0
    return spark.table(qualified(database, name)).count()


def append_quarantine(df: DataFrame, database: str, name: str) -> int:
    """Append rejected rows to an external quarantine table; returns how many.

    Inputs say differently where a record came from (a file, a line of it), so the table gets the
    columns that it lacks."""
    spark = df.sparkSession
    before = table_rows(spark, database, name)
    if not spark.catalog.tableExists(f"{database}.{name}"):
        df.write.option("path", new_run_dir(spark, f"quarantine_{name}")).saveAsTable(qualified(database, name))
        return table_rows(spark, database, name)
    known = spark.table(qualified(database, name)).columns
    more = [f for f in df.schema if f.name not in known]
    if more:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in more)
        spark.sql(f"ALTER TABLE {qualified(database, name)} ADD COLUMNS ({columns})")
    order = [*known, *(f.name for f in more)]
    df.select(*[F.col(c) if c in df.columns else F.lit(None).alias(c) for c in order]).write.insertInto(qualified(database, name))
    return table_rows(spark, database, name) - before


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Columns in table order, cast to the declared types."""
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in _declared(spec)])


def _declared(spec: TableSpec) -> list[tuple[str, str]]:
    lead = [(spec.generated_key, "bigint")] if spec.generated_key else []
    return lead + [(c.name, c.sql_type) for c in spec.columns]


def write_distributed(df: DataFrame, spec: TableSpec, buckets: int) -> DataFrame:
    """Hash-distribute rows on the spec's distribution key so each task writes one bucket.

    Rows without a key are spread over all tasks. Hashing skips nulls, so the extra column, which
    is null wherever there is a key, moves no other row.
    """
    keys = [F.col(c) for c in spec.distribute_by]
    keyless = F.when(F.coalesce(*keys).isNull(), F.xxhash64(*df.columns))
    return df.repartition(buckets, *keys, keyless)


def write_sorted(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Range-partition and sort on the spec's sort key (for tables that are not bucketed)."""
    cols = [F.col(c).asc_nulls_last() for c in spec.sort_by]
    return df.repartitionByRange(*cols).sortWithinPartitions(*cols)


def replicate_dimension(df: DataFrame, max_bytes: int = 50_000_000) -> DataFrame:
    """Mark a dimension for broadcast joins when its measured size is at most ``max_bytes``.

    A larger one is left to the planner and adaptive execution, which fall back to a
    shuffled join with skew splitting.
    """
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df


def append_rows(df: DataFrame, database: str, spec: TableSpec, buckets: int | None = None, dealt: bool = False) -> int:
    """Append ``df`` to the table in the spec's layout; returns the number of rows added.

    Rows read from a table with the same buckets are ``dealt`` already: a task finds few buckets in the
    files it reads, so they are written without a shuffle."""
    spark = df.sparkSession
    data = conform(df, spec)
    if spec.distribute_by and not dealt:
        data = write_distributed(data, spec, buckets or table_buckets(spark, database, spec))
    elif spec.sort_by and not dealt:
        data = write_sorted(data, spec)
    before = table_rows(spark, database, spec.name)
    data.write.insertInto(qualified(database, spec))
    return table_rows(spark, database, spec.name) - before


def table_buckets(spark: SparkSession, database: str, spec: TableSpec) -> int:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified(database, spec)}").collect()
    for r in rows:
        if r[0] == "Num Buckets":
            return int(r[1])
    return default_buckets(spark)


def max_key(spark: SparkSession, database: str, spec: TableSpec, column: str) -> int:
    """Largest value of a generated key already in the table, -1 when empty."""
    value = spark.table(qualified(database, spec)).agg(F.max(column)).first()[0]
    return -1 if value is None else int(value)

