"""End-to-end loads into a warehouse database.

``load_staging`` appends raw input to the staging tables, ``populate_star`` builds and
appends the star tables from staging, ``full_refresh`` resets and runs both. Dimensions
are written before the fact, and the fact is matched against all rows that the songs and
artists tables then hold. Rows added are counted from table metadata before and after each
append.

``incremental_refresh`` processes only log files it has not processed before. Each batch
appends its rows as a new (``batch_id``, ``attempt``) partition and commits by appending
its files to a manifest, last; readers see committed attempts only. A stopped batch is
redone as a fresh attempt: nothing is overwritten and nothing counts twice.

Tables are external, each in a folder made for it, so resetting the schema removes
catalog entries and never deletes files written by an earlier run.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.relational import first_per_key
from starloom.plans import star
from starloom.plans.loads import load_staging_events, load_staging_songs
from starloom.plans.warehouse import (
    append_quarantine,
    append_rows,
    conform,
    create_tables,
    drop_table_entry,
    drop_tables,
    max_key,
    qualified,
    replicate_dimension,
)
from starloom.session import new_run_dir
from starloom.sources.files import read_log_lines, read_song_files
from starloom.sources.staging import Staged, stage_table
from starloom.specs import (
    ALL_SPECS,
    ARTISTS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    TIME,
    USERS,
    TableSpec,
)


def _exists(spark: SparkSession, database: str, name: str) -> bool:
    return spark.catalog.tableExists(f"{database}.{name}")


def ensure_tables(spark: SparkSession, database: str, specs=ALL_SPECS) -> None:
    """Create whichever of the tables are missing."""
    missing = [s for s in specs if not _exists(spark, database, s.name)]
    if missing:
        create_tables(spark, database, missing)


def append_staged(spark: SparkSession, database: str, staged: Staged) -> tuple[int, int]:
    """Append accepted rows (keys continuing after the table's largest) and quarantine the
    rest; returns (loaded, rejected), the rows each of the two appends added."""
    spec = staged.spec
    offset = max_key(spark, database, spec, spec.generated_key) + 1
    loaded = append_rows(staged.accepted(offset), database, spec)
    rejected = append_quarantine(staged.rejected(), database, f"{spec.name}_quarantine")
    return loaded, rejected


def load_staging(spark: SparkSession, database: str, log_lines: DataFrame, song_files: DataFrame) -> DataFrame:
    """Append raw log lines, then raw song files, to staging; report loaded and rejected."""
    ensure_tables(spark, database, [STAGING_EVENTS, STAGING_SONGS])
    ev = append_staged(spark, database, load_staging_events(log_lines).stored())
    so = append_staged(spark, database, load_staging_songs(song_files).stored())
    return spark.createDataFrame(
        [(STAGING_EVENTS.name, ev[0], ev[1]), (STAGING_SONGS.name, so[0], so[1])],
        "table_name string, loaded bigint, rejected bigint",
    )


def stage_parsed(spark: SparkSession, database: str, listen_log: DataFrame, song_catalog: DataFrame) -> DataFrame:
    """Append already parsed log and catalogue tables to staging; report loaded and rejected."""
    ensure_tables(spark, database, [STAGING_EVENTS, STAGING_SONGS])
    ev = append_staged(spark, database, stage_table(listen_log, STAGING_EVENTS, ("src_file",)))
    so = append_staged(spark, database, stage_table(song_catalog, STAGING_SONGS))
    return spark.createDataFrame(
        [(STAGING_EVENTS.name, ev[0], ev[1]), (STAGING_SONGS.name, so[0], so[1])],
        "table_name string, loaded bigint, rejected bigint",
    )


def populate_star(spark: SparkSession, database: str) -> DataFrame:
    """Build users, songs, artists and time, then songplays, from the staging tables and
    append them; report rows added per table.

    The fact is matched against the stored songs and artists, whichever run wrote them. A second
    run without a reset therefore doubles both and matches every record four times;
    :func:`full_refresh` is the repeatable job.
    """
    ensure_tables(spark, database, [USERS, SONGS, ARTISTS, TIME, SONGPLAYS])
    events = spark.table(qualified(database, STAGING_EVENTS))
    staged_songs = spark.table(qualified(database, STAGING_SONGS))
    added = {
        USERS.name: append_rows(star.build_users(events), database, USERS),
        SONGS.name: append_rows(star.build_songs(staged_songs), database, SONGS),
        ARTISTS.name: append_rows(star.build_artists(staged_songs), database, ARTISTS),
        TIME.name: append_rows(star.build_time(events), database, TIME),
    }
    catalogue = star.song_catalogue(
        replicate_dimension(spark.table(qualified(database, SONGS))),
        replicate_dimension(spark.table(qualified(database, ARTISTS))),
    )
    offset = max_key(spark, database, SONGPLAYS, "songplay_id") + 1
    facts = star.build_songplays(events, catalogue, id_offset=offset)
    added[SONGPLAYS.name] = append_rows(facts, database, SONGPLAYS)
    return spark.createDataFrame(list(added.items()), "table_name string, rows_added bigint")


def table_counts(spark: SparkSession, database: str, specs) -> DataFrame:
    """table_name, row_count of each table as it now stands."""
    rows = [(s.name, spark.table(qualified(database, s)).count()) for s in specs]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def full_refresh(spark: SparkSession, database: str, log_lines: DataFrame, song_files: DataFrame) -> DataFrame:
    """Drop and recreate all seven tables, load both raw inputs, populate the star schema;
    report final row counts. Rerunning it, also after a stop, gives the same tables."""
    _reload(spark, database, log_lines, song_files)
    return table_counts(spark, database, ALL_SPECS)


def refresh_from_folders(spark: SparkSession, database: str, log_path: str, song_path: str) -> DataFrame:
    """:func:`full_refresh` from every log file and song file under two folders, at any depth.

    Returns table_name, row_count and rejected, the lines or files quarantined (null for the
    star tables)."""
    loaded = _reload(spark, database, read_log_lines(spark, log_path), read_song_files(spark, song_path))
    counts = table_counts(spark, database, ALL_SPECS)
    return counts.join(loaded.select("table_name", "rejected"), "table_name", "left")


def stored_contents(spark: SparkSession, database: str) -> DataFrame:
    """Every row of the seven tables: table_name and fields, its values as text without
    generated ids."""
    parts = [
        spark.table(qualified(database, s)).select(
            F.lit(s.name).alias("table_name"), F.array(*[F.col(c.name).cast("string") for c in s.columns]).alias("fields")
        )
        for s in ALL_SPECS
    ]
    return reduce(DataFrame.unionByName, parts)


def _reload(spark: SparkSession, database: str, log_lines: DataFrame, song_files: DataFrame) -> DataFrame:
    """Reset the seven tables and fill them; report loaded and rejected rows of staging."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    drop_tables(spark, database, ALL_SPECS)
    for quarantine in (STAGING_EVENTS, STAGING_SONGS):
        drop_table_entry(spark, database, quarantine.name + "_quarantine")
    create_tables(spark, database, ALL_SPECS)
    loaded = load_staging(spark, database, log_lines, song_files)
    populate_star(spark, database)
    return loaded


# Incremental refresh -----------------------------------------------------------------------

BATCH = "batch_id"
ATTEMPT = "attempt"
MANIFEST = "processed_files"


def _incremental_ddl(spark: SparkSession, database: str, spec: TableSpec, root: str) -> None:
    if _exists(spark, database, spec.name):
        return
    lead = [f"`{spec.generated_key}` BIGINT"] if spec.generated_key else []
    cols = ", ".join(
        lead + [f"`{c.name}` {c.sql_type.upper()}" for c in spec.columns] + [f"`{BATCH}` BIGINT", f"`{ATTEMPT}` STRING"]
    )
    spark.sql(
        f"CREATE TABLE {qualified(database, spec)} ({cols}) USING parquet PARTITIONED BY ({BATCH}, {ATTEMPT}) "
        f"LOCATION '{root}/{spec.name}'"
    )


def _write_attempt(df: DataFrame, database: str, spec: TableSpec, batch: int, attempt: str) -> None:
    """Add the rows as the (batch, attempt) partition. Nothing is overwritten: an attempt
    that never commits is simply never read."""
    data = conform(df, spec)
    if spec.sort_by:
        data = data.sortWithinPartitions(*[F.col(c).asc_nulls_last() for c in spec.sort_by])
    view = f"_batch_{spec.name}_{uuid.uuid4().hex[:8]}"
    data.createOrReplaceTempView(view)
    try:
        df.sparkSession.sql(
            f"INSERT INTO {qualified(database, spec)} PARTITION ({BATCH}={int(batch)}, {ATTEMPT}='{attempt}') "
            f"SELECT * FROM {view}"
        )
    finally:
        df.sparkSession.catalog.dropTempView(view)


def _committed(spark: SparkSession, database: str) -> DataFrame:
    """Files processed so far, with the batch and the attempt that committed them."""
    return spark.table(qualified(database, MANIFEST))


def _committed_rows(spark: SparkSession, database: str, spec: TableSpec) -> DataFrame:
    """Rows of committed attempts only."""
    done = _committed(spark, database).select(BATCH, ATTEMPT).distinct()
    return spark.table(qualified(database, spec)).join(done, [BATCH, ATTEMPT], "left_semi")


def incremental_refresh(
    spark: SparkSession,
    database: str,
    listen_log: DataFrame,
    song_catalog: DataFrame,
    max_files: int | None = None,
) -> int:
    """Process the next batch of unprocessed log files; returns how many files it took.

    The catalogue is staged into songs and artists once, by the first batch. Users are
    kept as a full snapshot per batch: the previous snapshot and the batch's candidates
    reduced by the first-row rule. Time and songplays get the batch's rows only. The
    batch counts as done when its files are appended to the manifest, which happens last;
    a stopped batch leaves only rows of an uncommitted attempt, which readers ignore.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    root = None
    for spec in (USERS, SONGS, ARTISTS, TIME, SONGPLAYS):
        if not _exists(spark, database, spec.name):
            root = root or new_run_dir(spark, f"incremental_{database}")
            _incremental_ddl(spark, database, spec, root)
    if not _exists(spark, database, MANIFEST):
        root = root or new_run_dir(spark, f"incremental_{database}")
        spark.sql(
            f"CREATE TABLE {qualified(database, MANIFEST)} (src_file STRING, {BATCH} BIGINT, {ATTEMPT} STRING, next_id BIGINT) "
            f"USING parquet LOCATION '{root}/{MANIFEST}'"
        )

    done = _committed(spark, database)
    last_row = (
        done.groupBy(BATCH, ATTEMPT).agg(F.max("next_id").alias("next_id")).orderBy(F.col(BATCH).desc()).limit(1).collect()
    )
    last = None if not last_row else (int(last_row[0][BATCH]), last_row[0][ATTEMPT])
    batch = 0 if last is None else last[0] + 1
    attempt = uuid.uuid4().hex
    new_files = listen_log.select("src_file").distinct().join(done.select("src_file"), "src_file", "left_anti")
    if max_files is not None:
        new_files = new_files.orderBy("src_file").limit(max_files)
    new_files = new_files.checkpoint(eager=True)
    n_files, first_file, last_file = new_files.agg(F.count("*"), F.min("src_file"), F.max("src_file")).first()
    if n_files == 0:
        return 0

    # The range of names lets the scan skip what lies outside it; the batch is read and staged once.
    batch_log = listen_log.where(F.col("src_file").between(first_file, last_file)).join(new_files, "src_file", "left_semi")
    events = stage_table(batch_log, STAGING_EVENTS, ("src_file",)).accepted().checkpoint()

    if last is None:
        staged_songs = stage_table(song_catalog, STAGING_SONGS).accepted()
        _write_attempt(star.build_songs(staged_songs), database, SONGS, batch, attempt)
        _write_attempt(star.build_artists(staged_songs), database, ARTISTS, batch, attempt)
        songs_now = spark.table(qualified(database, SONGS)).where(F.col(ATTEMPT) == attempt)
        artists_now = spark.table(qualified(database, ARTISTS)).where(F.col(ATTEMPT) == attempt)
    else:
        songs_now = _committed_rows(spark, database, SONGS)
        artists_now = _committed_rows(spark, database, ARTISTS)

    candidates = star.build_users(events)
    if last is not None:
        previous = _committed_rows(spark, database, USERS).where(F.col(BATCH) == F.lit(last[0]))
        candidates = candidates.unionByName(previous.drop(BATCH, ATTEMPT))
    snapshot = first_per_key(candidates, ["user_id"], star.USER_ORDER)
    _write_attempt(snapshot, database, USERS, batch, attempt)

    _write_attempt(star.build_time(events), database, TIME, batch, attempt)
    # Artists are many times larger in memory than in their files, whose size would have them broadcast.
    catalogue = star.song_catalogue(songs_now.drop(BATCH, ATTEMPT), artists_now.drop(BATCH, ATTEMPT).hint("merge"))
    # Ids go on after the largest committed one, which the manifest keeps.
    next_id = last_row[0]["next_id"] if last_row else 0
    _write_attempt(star.build_songplays(events, catalogue, id_offset=next_id), database, SONGPLAYS, batch, attempt)
    written = spark.table(qualified(database, SONGPLAYS)).where((F.col(BATCH) == batch) & (F.col(ATTEMPT) == attempt))
    largest = written.agg(F.max("songplay_id")).first()[0]
    next_id = next_id if largest is None else largest + 1

    # Commit last: only now does the batch count as done.
    new_files.select(
        "src_file", F.lit(batch).cast("bigint").alias(BATCH), F.lit(attempt).alias(ATTEMPT),
        F.lit(next_id).cast("bigint").alias("next_id"),
    ).write.insertInto(qualified(database, MANIFEST))
    return n_files


def incremental_counts(spark: SparkSession, database: str) -> DataFrame:
    """Row counts of the five star tables kept by :func:`incremental_refresh`."""
    done = _committed(spark, database)
    last = done.agg(F.max(BATCH)).first()[0]
    rows = []
    for spec in (USERS, SONGS, ARTISTS, TIME, SONGPLAYS):
        t = _committed_rows(spark, database, spec)
        if spec is USERS:
            t = t.where(F.col(BATCH) == F.lit(-1 if last is None else int(last)))
        rows.append((spec.name, t.count()))
    return spark.createDataFrame(rows, "table_name string, row_count bigint")
