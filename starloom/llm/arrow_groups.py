"""Helpers for functions that run over Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_CHARS = 1_000_000


def text_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = CHUNK_CHARS
) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices holding about ``limit`` bytes of text, and one row at least.

    A task then needs memory for one slice, however many rows a batch holds.
    """
    for batch in batches:
        sizes = np.nan_to_num(pc.binary_length(batch[column]).to_numpy(zero_copy_only=False).astype(float))
        ends = np.cumsum(sizes + 16)
        start = 0
        while start < batch.num_rows:
            reach = (ends[start - 1] if start else 0) + limit
            stop = max(start + 1, int(np.searchsorted(ends, reach, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def sorted_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Whole key groups from batches sorted by ``keys``: tables of complete groups.

    Several groups share a table; a group is never cut. Memory is bounded by one batch and
    one group.
    """
    held: list[pa.RecordBatch] = []
    last: tuple | None = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        columns = [batch[k] for k in keys]
        end = tuple(c[batch.num_rows - 1].as_py() for c in columns)
        new = group_starts(columns)
        if last is not None and end == last and len(new) == 1:
            held.append(batch)
            continue
        cut = int(new[-1])
        if cut:
            held.append(batch.slice(0, cut))
        if held:
            yield pa.Table.from_batches(held)
        held, last = [batch.slice(cut)], end
    if held:
        yield pa.Table.from_batches(held)


def group_starts(columns: list[pa.Array]) -> np.ndarray:
    """Row numbers at which the value of any of the (null-free, integer) columns changes."""
    n = len(columns[0])
    change = np.zeros(n, dtype=bool)
    if n:
        change[0] = True
    for c in columns:
        v = c.to_numpy(zero_copy_only=False)
        change[1:] |= v[1:] != v[:-1]
    return np.flatnonzero(change)
