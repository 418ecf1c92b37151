"""Exactly-once micro-batch output.

A streaming query's checkpoint records which input files each micro-batch read and which
batches finished. Each batch writes its output to a new attempt folder and commits it with
a marker; a batch rerun after a stop commits a second, identical attempt, and readers take
one committed attempt per batch, so each batch is seen once.
"""

from __future__ import annotations

import uuid

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

BATCH_COL = "batch_id"
ATTEMPT_COL = "attempt"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class BatchStore:
    """Per-batch Parquet output under ``root``, readable as one table with ``batch_id``.

    Every write goes to a new attempt folder, ``data/batch_id=<n>/attempt=<id>``, and is
    then committed by appending a marker row to ``commits``. Readers take one committed
    attempt per batch. Nothing is ever overwritten or deleted: a batch rerun after a stop
    writes a fresh attempt, and an attempt that never committed is never read.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self._commit_schema = StructType(
            [StructField(BATCH_COL, LongType()), StructField(ATTEMPT_COL, StringType()), StructField("last_id", LongType())]
        )
        # Appending nothing makes both folders exist without touching earlier output.
        spark.createDataFrame([], self._commit_schema).write.mode("append").parquet(self._commits)
        spark.createDataFrame([], schema).write.mode("append").parquet(f"{self._data}/{BATCH_COL}=-1/{ATTEMPT_COL}=none")

    @property
    def _data(self) -> str:
        return f"{self.root}/data"

    @property
    def _commits(self) -> str:
        return f"{self.root}/commits"

    def write(self, df: DataFrame, batch_id: int, id_col: str | None = None) -> None:
        """Write and commit a batch. With ``id_col``, the commit keeps its largest generated id."""
        attempt = uuid.uuid4().hex
        folder = f"{self._data}/{BATCH_COL}={int(batch_id)}/{ATTEMPT_COL}={attempt}"
        df.select(*self.schema.fieldNames()).write.parquet(folder)
        last_id = None
        if id_col:
            last_id = self.spark.read.schema(self.schema).parquet(folder).agg(F.max(id_col)).first()[0]
        commit = self.spark.createDataFrame([(int(batch_id), attempt, last_id)], self._commit_schema)
        commit.write.mode("append").parquet(self._commits)

    def next_id(self, batch_id: int) -> int:
        """The first generated id that is free for a batch: after all of earlier batches."""
        commits = self.spark.read.schema(self._commit_schema).parquet(self._commits)
        last = commits.where(F.col(BATCH_COL) < int(batch_id)).agg(F.max("last_id")).first()[0]
        return 0 if last is None else last + 1

    def read(self) -> DataFrame:
        full = StructType(
            list(self.schema.fields) + [StructField(BATCH_COL, LongType()), StructField(ATTEMPT_COL, StringType())]
        )
        commits = self.spark.read.schema(self._commit_schema).parquet(self._commits)
        chosen = commits.groupBy(BATCH_COL).agg(F.min(ATTEMPT_COL).alias(ATTEMPT_COL))
        df = self.spark.read.schema(full).parquet(self._data).where(F.col(BATCH_COL) >= 0)
        return df.join(F.broadcast(chosen), [BATCH_COL, ATTEMPT_COL], "left_semi").drop(ATTEMPT_COL)


def file_stream(
    spark: SparkSession, folder: str, schema: StructType, glob: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Parquet files landing in ``folder`` (optionally only names matching ``glob``) as a
    stream with a declared schema, oldest first."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(folder)


def run_batches(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                output_mode: str = "append") -> None:
    """Process everything available now, batch by batch, then stop.

    Progress lives in ``checkpoint``: a rerun with the same checkpoint resumes after the
    last finished batch and reruns an unfinished one. State is kept in RocksDB, beyond executor
    memory, unless the session names another store.
    """
    conf = stream.sparkSession.conf
    chosen = conf.get(STATE_STORE, None)
    if chosen is None:
        conf.set(STATE_STORE, ROCKSDB)
    query = (
        stream.writeStream.foreachBatch(lambda df, batch_id: handle(df, int(batch_id)))
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    if chosen is None:
        conf.unset(STATE_STORE)
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def latest_per_key(store: BatchStore, keys: list[str]) -> DataFrame:
    """For update-mode outputs: each key's row from the last batch that emitted it."""
    rows = store.read()
    values = [c for c in store.schema.fieldNames() if c not in keys]
    best = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("_v"))
    return best.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
