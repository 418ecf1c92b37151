"""Best items for each user by the inner product of their vectors, without items the user knows.

Users are dealt into blocks and items into parts. A task holds one block of users and streams one part
of the items past it, longest vectors first: a user whose best items so far beat whatever a vector of
that length could reach is done. No score leaves a task but those of a user's best items there.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Users that one task holds, about.
USER_BLOCK = 65_536
#: Tasks that share the items for one block of users.
ITEM_PARTS = 32
#: Users and items whose products are taken at once, at most. A block starts with few items, which give
#: each user a score to beat.
USERS_AT_ONCE, ITEMS_AT_ONCE, FIRST_ITEMS = 4096, 512, 16

_USER, _KNOWN, _ITEM = range(3)


def best_unknown(users: DataFrame, items: DataFrame, known: DataFrame, k: int) -> DataFrame:
    """Candidates ``user``, ``item``, ``score`` among which are each user's ``k`` best unknown items (ties: the
    smaller item), at most ``k`` from every part of the items.

    ``users`` and ``items``: ``id``, a non-negative int without repeats, and ``features``, an array of floats.
    ``known``: distinct pairs ``user``, ``item`` of these.
    """
    blocks = -(-users.count() // USER_BLOCK) or 1
    block = F.pmod(F.xxhash64("user"), F.lit(blocks))
    part = F.pmod(F.xxhash64("item"), F.lit(ITEM_PARTS))
    every_part = F.explode(F.sequence(F.lit(0), F.lit(ITEM_PARTS - 1)))
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    length = F.aggregate("features", F.lit(0.0), lambda s, x: s + x.cast("double") * x)

    def placed(rows: DataFrame, kind: int) -> DataFrame:
        cell = (F.col("block") * ITEM_PARTS + F.col("part")).cast("int").alias("cell")
        return rows.select(cell, F.lit(kind).alias("kind"), "length", "user", "item", "features")

    none = F.lit(0)
    rows = (
        placed(users.select(F.col("id").alias("user"), none.alias("item"), "features", F.lit(0.0).alias("length"))
               .select("*", block.alias("block"), every_part.alias("part")), _USER)
        .unionByName(placed(known.select("user", "item", F.lit(None).cast("array<float>").alias("features"), F.lit(0.0).alias("length"),
                                         block.alias("block"), part.alias("part")), _KNOWN))
        .unionByName(placed(items.select(F.col("id").alias("item"), none.alias("user"), "features", length.alias("length"))
                            .select("*", every_block.alias("block"), part.alias("part")), _ITEM))
    )
    return (
        rows.repartitionById(blocks * ITEM_PARTS, "cell")
        .sortWithinPartitions("cell", "kind", F.desc("length"), "user", "item")
        .mapInArrow(lambda batches: _search(batches, k), "user int, item int, score double")
    )


class _Block:
    """Users with the best items seen so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, known: np.ndarray, k: int):
        self.ids, self.vectors, self.known, self.k = ids, vectors, known, k
        self.length = np.linalg.norm(vectors.astype(np.float64), axis=1)
        self.scores = np.full((len(ids), k), -np.inf, dtype=np.float32)
        self.items = np.zeros((len(ids), k), dtype=np.int64)

    def meet(self, items: np.ndarray, vectors: np.ndarray) -> None:
        """Try items, sorted by falling length."""
        reach = self.length * np.linalg.norm(vectors[0].astype(np.float64)) * (1 + 1e-5) + 1e-30
        live = np.flatnonzero(reach >= self.scores[:, -1])
        for start in range(0, len(live), USERS_AT_ONCE):
            users = live[start : start + USERS_AT_ONCE]
            scores = self.vectors[users] @ vectors.T
            i, j = np.nonzero(scores >= self.scores[users, -1:])
            pairs = (users[i] << 32) + items[j]
            fresh = self.known[np.searchsorted(self.known, pairs)] != pairs
            i, j = i[fresh], j[fresh]
            if len(i):
                self._keep(users[i], items[j], scores[i, j])

    def _keep(self, users: np.ndarray, items: np.ndarray, scores: np.ndarray) -> None:
        order = np.lexsort((items, -scores, users))
        users, items, scores = users[order], items[order], scores[order]
        place = np.arange(len(users)) - np.searchsorted(users, users)
        best = place < self.k
        met, number = np.unique(users[best], return_inverse=True)
        new_scores = np.full((len(met), self.k), -np.inf, dtype=np.float32)
        new_items = np.zeros((len(met), self.k), dtype=np.int64)
        new_scores[number, place[best]], new_items[number, place[best]] = scores[best], items[best]
        all_scores = np.hstack([self.scores[met], new_scores])
        all_items = np.hstack([self.items[met], new_items])
        top = np.lexsort((all_items, -all_scores), axis=1)[:, : self.k]
        self.scores[met] = np.take_along_axis(all_scores, top, axis=1)
        self.items[met] = np.take_along_axis(all_items, top, axis=1)

    def result(self) -> pa.RecordBatch:
        i, j = np.nonzero(self.scores > -np.inf)
        columns = [pa.array(self.ids[i], pa.int32()), pa.array(self.items[i, j], pa.int32()), pa.array(self.scores[i, j], pa.float64())]
        return pa.RecordBatch.from_arrays(columns, names=["user", "item", "score"])


def _vectors(rows: pa.RecordBatch) -> np.ndarray:
    return rows["features"].flatten().to_numpy().reshape(rows.num_rows, -1)


def _search(batches: Iterable[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Stream sorted rows: a cell's users come first, then the pairs known, then items by falling length."""
    place, block, users, known = None, None, [], []
    for batch in batches:
        cells, kinds = batch["cell"].to_numpy(), batch["kind"].to_numpy()
        cuts = np.flatnonzero((np.diff(cells) != 0) | (np.diff(kinds) != 0)) + 1
        for start, stop in zip([0, *cuts], [*cuts, batch.num_rows]):
            if start == stop:
                continue
            if cells[start] != place:
                if block is not None:
                    yield block.result()
                place, block, users, known = cells[start], None, [], []
            rows = batch.slice(int(start), int(stop - start))
            if kinds[start] == _USER:
                users.append((rows["user"].to_numpy(), _vectors(rows)))
            elif kinds[start] == _KNOWN:
                known.append((rows["user"].to_numpy(), rows["item"].to_numpy()))
            elif users:
                if block is None:
                    ids, vectors = (np.concatenate(x) for x in zip(*users))
                    pairs = [(np.searchsorted(ids, u).astype(np.int64) << 32) + i for u, i in known]
                    # The last entry lies behind every pair.
                    block, step = _Block(ids, vectors, np.concatenate([*pairs, [np.iinfo(np.int64).max]]), k), FIRST_ITEMS
                items, vectors = rows["item"].to_numpy().astype(np.int64), _vectors(rows)
                a = 0
                while a < len(items):
                    block.meet(items[a : a + step], vectors[a : a + step])
                    a, step = a + step, min(2 * step, ITEMS_AT_ONCE)
    if block is not None:
        yield block.result()
