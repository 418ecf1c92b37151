"""Exact search for the highest inner products, with vectors bucketed by length.

Queries meet all vectors block by block: a task holds one block of queries and streams vectors to
it, longest first, in buckets. For each bucket and query, the score to beat gives a local cosine
threshold. Above 1 the bucket is skipped. A low threshold prunes by length: only vectors long
enough are tried. A high one prunes by coordinate: a vector must lie near the query in the
query's largest coordinate. Products of what is left are verified exactly.

Components are scaled and rounded down to integers, so scores are integers. Ties go to the
smaller id, and a row never finds its own id.

Defined results for odd input: vectors that are null, empty or hold a null or non-finite
component take no part, and neither do rows without id; only vectors of the same dimension are
compared; repeated rows are all candidates. Other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


SCALE = 256
QUERY_BLOCK = 4096
#: Vectors that one task streams past a block of queries, on average.
STREAM = 32_768
BUCKET = 1024
LOW_COSINE = 0.5


def integer_vectors(rows: DataFrame, scale: int = SCALE) -> DataFrame:
    """``id``, ``dim``, ``vector`` of scaled integers and ``length2``, its squared length."""
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = F.transform(x, lambda v: F.floor(v * scale).cast("long"))
    square = F.aggregate("vector", F.lit(0.0), lambda s, v: s + v.cast("double") * v.cast("double"))
    return (
        rows.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
        .select(F.col("vec_id").cast("long").alias("id"), F.size("embedding").alias("dim"), whole.alias("vector"))
        .withColumn("length2", square)
    )


def top_products(rows: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` best partners of every query: ``query_id``, ``rank``, ``vec_id``, ``score``."""
    vectors = integer_vectors(rows)
    queries = vectors.where(is_query)
    totals = vectors.agg(F.count(F.lit(1)), F.count(F.when(is_query, 1))).first()
    blocks, parts = -(-totals[1] // QUERY_BLOCK) or 1, -(-totals[0] // STREAM) or 1
    some = F.pmod(F.xxhash64("id"), F.lit(blocks))
    asked = queries.select(
        some.alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"),
        F.lit(False).alias("candidate"),
        "*",
    )
    tried = vectors.select(
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
        F.pmod(F.xxhash64("id", F.lit("part")), F.lit(parts)).alias("part"),
        F.lit(True).alias("candidate"),
        "*",
    )
    best = (
        asked.unionByName(tried)
        .repartition(blocks * parts, "block", "part")
        .sortWithinPartitions("block", "part", "dim", "candidate", F.desc("length2"), "id")
        .mapInArrow(lambda batches: _search(batches, k), "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


class _Block:
    """A block of queries with the best partners seen so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.length = np.sqrt((vectors.astype(np.float64) ** 2).sum(1))
        self.unit = vectors / np.maximum(self.length, 1e-300)[:, None]
        self.focus = np.abs(self.unit).argmax(1)
        self.top = np.zeros((0, 3), dtype=np.int64)  # query number, score, id
        self.least = np.full(len(ids), -np.inf)

    def meet(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Try a bucket of vectors, sorted by falling length."""
        length = np.sqrt((vectors.astype(np.float64) ** 2).sum(1))
        bound = self.length * length[0]
        with np.errstate(invalid="ignore", divide="ignore"):
            cosine = np.where(bound > 0, self.least / bound, np.where(self.least > 0, np.inf, -np.inf))
        live = np.flatnonzero(cosine <= 1 + 1e-9)
        if not len(live):
            return
        # By length: |q| |v| must reach the score to beat.
        near = self.length[live, None] * length[None, :] * (1 + 1e-9) + 1e-6 >= self.least[live, None]
        sharp = np.flatnonzero(cosine[live] > LOW_COSINE)
        if len(sharp):
            q = live[sharp]
            at = self.unit[q, self.focus[q]][:, None]
            unit = (vectors / np.maximum(length, 1e-300)[:, None])[:, self.focus[q]].T
            c = np.minimum(cosine[q], 1)[:, None]
            reach = np.sqrt((1 - c**2) * np.maximum(1 - at**2, 0)) + 1e-6
            near[sharp] &= np.abs(unit - at * c) <= reach + np.abs(at) * (1 - c)
        i, j = np.nonzero(near)
        i = live[i]
        if float(bound.max()) < 2**52:
            if len(i) * 8 > len(live) * len(ids):
                scores = (self.vectors.astype(np.float64) @ vectors.T.astype(np.float64))[i, j].astype(np.int64)
            else:
                scores = np.concatenate(
                    [np.einsum("ij,ij->i", self.vectors[i[a : a + 65536]], vectors[j[a : a + 65536]]) for a in range(0, len(i), 65536)]
                    or [np.zeros(0, np.int64)]
                )
        else:
            scores = (self.vectors @ vectors.T)[i, j]
        good = (scores >= self.least[i]) & (self.ids[i] != ids[j])
        fresh = np.stack([i[good], scores[good], ids[j[good]]], axis=1).astype(np.int64)
        both = np.concatenate([self.top, fresh])
        both = both[np.lexsort((both[:, 2], -both[:, 1], both[:, 0]))]
        start = np.searchsorted(both[:, 0], both[:, 0])
        self.top = both[np.arange(len(both)) - start < self.k]
        number, size = np.unique(self.top[:, 0], return_counts=True)
        full = number[size == self.k]
        self.least[full] = self.top[np.searchsorted(self.top[:, 0], full, side="right") - 1, 1]

    def result(self) -> pa.RecordBatch:
        columns = [self.ids[self.top[:, 0]], self.top[:, 2], self.top[:, 1]]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])


def _search(batches, k):
    """Stream sorted rows: a block's queries come first, then vectors by falling length."""
    place, block, asked = None, None, []
    for batch in batches:
        for start in range(0, batch.num_rows, BUCKET):
            rows = batch.slice(start, BUCKET)
            keys = np.stack([rows[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("block", "part", "dim", "candidate")], 1)
            cuts = np.r_[0, np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1, len(keys)]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                here, dim = tuple(keys[a][:3]), int(keys[a][2])
                if here != place:
                    if block is not None:
                        yield block.result()
                    place, block, asked = here, None, []
                part = rows.slice(int(a), int(b - a))
                ids = part["id"].to_numpy()
                vectors = part["vector"].flatten().to_numpy().reshape(-1, dim)
                if not keys[a][3]:
                    asked.append((ids, vectors))
                    continue
                if asked:
                    block = _Block(*(np.concatenate(x) for x in zip(*asked, strict=True)), k)
                    asked = []
                if block is not None:
                    block.meet(ids, vectors)
    if block is not None:
        yield block.result()
