"""Similarity join of documents on five-word shingles: which texts are near copies.

Two documents link when the Jaccard similarity of their shingle sets is at least 0.8. The
join never compares all pairs:

1. Shingles are ordered rare first, by the number of documents that hold each. Two sets that link must
   share one of their first ``n - ceil(0.8 n) + 1`` shingles, so only those prefixes are joined.
   Passages that many documents repeat come last and join only documents made up of them.
2. Pairs from short posting lists pass a length filter, a positional filter and a suffix
   filter (an upper bound of the overlap from counts per hash class) before any set is read.
   Long lists, which groups of copies make, give one edge per posting instead of all pairs.
3. What survives splits into small bundles of documents. Each bundle's sets are read once and
   every pair in it is verified exactly, in blocks when the bundle is large.

Documents with equal sets are joined as one from the start. Lower-casing covers A-Z, and words
are separated by ASCII white space.

Defined results for odd input: a document without words or text has no shingles and links with
nothing; one with fewer than five words has its whole word sequence as its only shingle; rows
that repeat a document join its component; rows without a ``doc_id`` link like others, and a component
of only such rows has no id. Other columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrow_groups import group_starts, sorted_groups, text_chunks
from starloom.llm.word_hashes import Words, byte_table, mix, sequence_hashes
from starloom.operators.graph import connected_components
from starloom.session import shared_dir

WIDTH = 5
#: Similarity as a fraction, so that the comparison is exact.
SHARE, WHOLE = 80, 100
#: Slots of the table of shingle frequencies (a byte each), and how many of them make a row.
SLOT_BITS, SLAB = 24, 1 << 16
#: Shingles that a task counts in memory at once.
COUNTED_AT_ONCE = 1 << 22
#: Shingles in 2**10 documents or more are dealt out by document.
COMMON_LEVEL = 10
#: Lists up to this length give pairs; longer ones give one edge per posting.
PAIR_LIST = 16
#: Documents and shingles in a block of a large bundle.
BLOCK_DOCS, BLOCK_SHINGLES = 512, 500_000
_WORD_BYTES = byte_table(b" \t\n\x0b\x0c\r")


def similar_documents(docs: DataFrame) -> DataFrame:
    """Each row's shingle count and the smallest ``doc_id`` reachable over links.

    Takes ``doc_id`` and ``text``; returns ``doc_id``, ``n_shingles``, ``component_id``.
    """
    signed, placed = _grouped(docs)
    return signed.join(placed, "key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _grouped(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every row with the key of its shingle set, and the group and component of every key."""
    shared_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), _text_hash().alias("text_hash"))
    signed = docs.mapInArrow(_sign, "doc_id long, text_hash long, n_shingles long, key long, classes binary").checkpoint()
    sets = (
        signed.where(F.col("key").isNotNull())
        .groupBy("key")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("first"),
            F.max("n_shingles").alias("n_shingles"),
            F.max("classes").alias("classes"),
        )
    )
    total = signed.agg(F.sum("n_shingles")).first()[0] or 0
    edges = _candidate_edges(docs, sets, total).checkpoint()
    bundles = _components(edges)
    links = _verified_links(docs, sets, bundles).checkpoint()
    groups = _components(links).withColumnRenamed("component", "group")
    joined = sets.select("key", "first_id").join(groups.withColumnRenamed("id", "key"), "key", "left")
    joined = joined.withColumn("group", F.coalesce("group", "key"))
    smallest = joined.groupBy("group").agg(F.min("first_id").alias("component_id"))
    return signed, joined.join(smallest, "group").select("key", "group", "component_id")


def _text_hash():
    return F.xxhash64(F.col("text").cast("string"))


def without_near_copies(docs: DataFrame) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest ``doc_id``.

    Rows are told apart by id and text, so different texts under one id are judged on their own. A row
    without an id stays only if no near copy has one.
    """
    signed, placed = _grouped(docs)
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    rows = signed.join(placed, "key").groupBy("group", row.alias("row")).agg(F.count("*").alias("times"))
    first = rows.groupBy("group").agg(F.min("row").alias("first"), F.sum("times").alias("size")).where("size > 1")
    copies = rows.join(first, "group").select("row.*", "times", (F.col("row") == F.col("first")).alias("stays")).checkpoint()

    def among(others: DataFrame):
        return F.col("doc_id").cast("long").eqNullSafe(others["_id"]) & (_text_hash() == others["_hash"])

    def named(found: DataFrame) -> DataFrame:
        return found.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))

    gone, repeated = named(copies.where("NOT stays")), named(copies.where("stays AND times > 1"))
    kept = docs.join(gone, among(gone), "left_anti")
    if repeated.isEmpty():
        return kept
    again = kept.join(repeated, among(repeated), "left_semi").withColumn("_hash", _text_hash())
    once = again.dropDuplicates(["doc_id", "_hash"]).select(*docs.columns)
    return kept.join(repeated, among(repeated), "left_anti").unionByName(once)


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words = Words([(t or "").encode("utf-8", "replace").lower() for t in texts], _WORD_BYTES)
    hashes = words.hashes()
    shingles = sequence_hashes(hashes, WIDTH)
    found = []
    for low, high in zip(words.bounds[:-1], words.bounds[1:], strict=True):
        if high - low >= WIDTH:
            found.append(np.unique(shingles[low : high - WIDTH + 1]))
        else:
            found.append(sequence_hashes(hashes[low:high], high - low)[:1] if high > low else hashes[:0])
    return found


def prefix_length(n: int) -> int:
    """How many rare-first shingles must be joined so that no link is lost."""
    return n - -(-SHARE * n // WHOLE) + 1


def _set_key(s: np.ndarray) -> int:
    both = np.array([np.bitwise_xor.reduce(mix(s)), s.sum(dtype=np.uint64)], dtype=np.uint64)
    return int(mix(both[:1] ^ mix(both[1:] + np.uint64(len(s)))).view(np.int64)[0])


def _classes(s: np.ndarray) -> bytes:
    """Shingles per hash class, with about four in each, as 16-bit counts."""
    bits = max(3, (len(s) // 4).bit_length())
    return np.bincount((s >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits).astype("<u2").tobytes()


def overlap_bound(a: bytes, b: bytes, n_a: int, n_b: int) -> int:
    """No fewer than the shingles that two sets share, from their counts per class."""
    x, y = np.frombuffer(a, "<u2").astype(np.int64), np.frombuffer(b, "<u2").astype(np.int64)
    size = min(len(x), len(y))
    apart = np.abs(x.reshape(size, -1).sum(1) - y.reshape(size, -1).sum(1)).sum()
    return int(n_a + n_b - apart) // 2


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_chunks(batches):
        sets = shingle_sets(part["text"].to_pylist())
        yield pa.RecordBatch.from_arrays(
            [
                part["doc_id"],
                part["text_hash"],
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([_set_key(s) if len(s) else None for s in sets], pa.int64()),
                pa.array([_classes(s) if len(s) else None for s in sets], pa.binary()),
            ],
            names=["doc_id", "text_hash", "n_shingles", "key", "classes"],
        )


def _shingle_levels(docs: DataFrame, total: int) -> np.ndarray:
    """How many documents hold a shingle, as a power of two, for every slot of shingle hashes.

    All ``total`` shingles are counted one by one, dealt over as many tasks as they need. Only then
    do those that several documents share enter the table, where the highest of a slot counts. So
    single shingles, however many, never hide a frequent one, and the size of the table bounds what
    reaches the driver.
    """
    shuffle = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(shuffle, -(-total // COUNTED_AT_ONCE))
    buckets = 4 * parts

    def deal(batches):
        held, size = [], 0
        for part in text_chunks(batches):
            sets = shingle_sets(part["text"].to_pylist())
            held, size = held + sets, size + sum(map(len, sets))
            if size >= COUNTED_AT_ONCE // 4:
                yield dealt(np.concatenate(held))
                held, size = [], 0
        if size:
            yield dealt(np.concatenate(held))

    def dealt(tokens):
        # Sorted, with the bytes of each place together, the prints compress by a quarter.
        placed = np.sort((tokens % np.uint64(buckets) << np.uint64(32)) | tokens >> np.uint64(32))
        prints = placed.astype("<u4").view("u1").reshape(-1, 4)
        return _cut((placed >> np.uint64(32)).astype(np.int64), [prints], ["bucket", "prints"])

    def count(batches):
        seen, times, held, size = np.zeros(0, np.int64), np.zeros(0, np.int64), [], 0

        def merged():
            tokens, place = np.unique(np.concatenate([seen, *held]), return_inverse=True)
            weights = np.concatenate([times, np.ones(size, np.int64)])
            return tokens, np.bincount(place, weights, len(tokens)).astype(np.int64)

        for batch in batches:
            for bucket, prints in zip(batch["bucket"].to_pylist(), batch["prints"].to_pylist(), strict=True):
                planes = np.frombuffer(prints, "u1").reshape(4, -1)
                held.append(np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64) + (bucket << 32))
                size += len(held[-1])
                if size >= COUNTED_AT_ONCE:
                    (seen, times), held, size = merged(), [], 0
        seen, times = merged()
        shared = times > 1
        slot = (seen[shared] & 0xFFFFFFFF) >> (32 - SLOT_BITS)
        level = np.log2(times[shared]).astype("<u1")
        order = np.argsort(slot, kind="stable")
        slot, level = slot[order], level[order]
        yield _cut(slot // SLAB, [(slot % SLAB).astype("<u4"), level], ["slab", "slots", "levels"])

    def highest(batches):
        slabs: dict[int, np.ndarray] = {}
        for batch in batches:
            for slab, slots, levels in zip(*(batch[c].to_pylist() for c in ("slab", "slots", "levels")), strict=True):
                table = slabs.setdefault(slab, np.zeros(SLAB, np.uint8))
                np.maximum.at(table, np.frombuffer(slots, "<u4"), np.frombuffer(levels, "<u1"))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(slabs), pa.int64()), pa.array([t.tobytes() for t in slabs.values()], pa.binary())],
            names=["slab", "levels"],
        )

    counted = docs.mapInArrow(deal, "bucket long, prints binary").repartition(parts, "bucket")
    levels = counted.mapInArrow(count, "slab long, slots binary, levels binary").repartition("slab")
    table = np.zeros(1 << SLOT_BITS, dtype=np.uint8)
    for row in levels.mapInArrow(highest, "slab long, levels binary").collect():
        table[row.slab * SLAB : (row.slab + 1) * SLAB] = np.frombuffer(bytes(row.levels), np.uint8)
    return table


def _cut(key: np.ndarray, columns: list[np.ndarray], names: list[str]) -> pa.RecordBatch:
    """One row per value of the sorted ``key``, with the bytes of its part of each column, place by place."""
    starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.zeros(0, np.int64)
    ends = np.append(starts, len(key))[1:]
    parts = [pa.array([c[i:j].T.tobytes() for i, j in zip(starts, ends, strict=True)], pa.binary()) for c in columns]
    return pa.RecordBatch.from_arrays([pa.array(key[starts], pa.int64()), *parts], names=names)


def _slot(s: np.ndarray) -> np.ndarray:
    return (s >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _candidate_edges(docs: DataFrame, sets: DataFrame, total: int) -> DataFrame:
    """Edges ``src``, ``dst`` such that documents which link are connected by them."""
    levels = docs.sparkSession.sparkContext.broadcast(_shingle_levels(docs, total))

    def post(batches):
        for part in text_chunks(batches):
            rows = []
            for s in shingle_sets(part["text"].to_pylist()):
                if not len(s):
                    continue
                often = levels.value[_slot(s)]
                first = np.lexsort((s, often))[: prefix_length(len(s))]
                key = np.int64(_set_key(s))
                token = s[first].view(np.int64)
                hot = often[first] >= COMMON_LEVEL
                same = np.full(len(first), key)
                rows.append((token, same, np.full(len(first), len(s)), np.arange(len(first)), hot))
            if rows:
                columns = [np.concatenate(c) for c in zip(*rows, strict=True)]
                kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.bool_())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                    names=["token", "key", "size", "position", "hot"],
                )

    posted = docs.mapInArrow(post, "token long, key long, size int, position int, hot boolean")
    # Common shingles are dealt out by document: each posting is an edge to the shingle itself.
    found = (
        posted.repartition(F.when(F.col("hot"), F.col("key")).otherwise(F.col("token")))
        .sortWithinPartitions("token", "key")
        .mapInArrow(_pair_up, "src long, dst long, pair boolean")
        .distinct()
        .checkpoint()
    )
    one = sets.select(F.col("key").alias("src"), F.col("n_shingles").alias("n_src"), F.col("classes").alias("c_src"))
    two = sets.select(F.col("key").alias("dst"), F.col("n_shingles").alias("n_dst"), F.col("classes").alias("c_dst"))
    close = found.where("pair").join(one, "src").join(two, "dst").mapInArrow(_close_pairs, "src long, dst long")
    return found.where("NOT pair").select("src", "dst").unionByName(close)


def _pair_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidates from each shingle's posting list."""
    for table in sorted_groups(batches, ["token"]):
        token, key, size, position, hot = (
            table[c].to_numpy() for c in ("token", "key", "size", "position", "hot")
        )
        fresh = np.ones(len(token), dtype=bool)
        fresh[1:] = (token[1:] != token[:-1]) | (key[1:] != key[:-1])
        src, dst, pair = [key[fresh & hot]], [token[fresh & hot]], [np.zeros((fresh & hot).sum(), dtype=bool)]
        keep = fresh & ~hot
        token, key, size, position = token[keep], key[keep], size[keep], position[keep]
        starts = np.flatnonzero(np.r_[True, token[1:] != token[:-1]]) if len(token) else np.zeros(0, int)
        lengths = np.diff(np.r_[starts, len(token)])
        long = np.repeat(lengths > PAIR_LIST, lengths)
        src.append(key[long])
        dst.append(np.repeat(key[starts], lengths)[long])
        pair.append(np.zeros(long.sum(), dtype=bool))
        # Pairs at distance d in all short lists at once.
        ends = np.repeat(starts + lengths, lengths)
        for d in range(1, PAIR_LIST):
            i = np.flatnonzero(~long & (np.arange(len(token)) + d < ends))
            if not len(i):
                break
            j = i + d
            a, b = size[i].astype(np.int64), size[j].astype(np.int64)
            shared = np.minimum(a - position[i], b - position[j])
            ok = (WHOLE + SHARE) * np.minimum(np.minimum(a, b), shared + np.minimum(position[i], position[j]))
            ok = ok >= SHARE * (a + b)
            src.append(key[i[ok]])
            dst.append(key[j[ok]])
            pair.append(np.ones(ok.sum(), dtype=bool))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(c)) for c in (src, dst, pair)], names=["src", "dst", "pair"]
        )


def _close_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Suffix filter: drop pairs whose counts per class rule out enough shared shingles."""
    for batch in batches:
        rows = zip(*(batch[c].to_pylist() for c in ("n_src", "n_dst", "c_src", "c_dst")), strict=True)
        ok = [(WHOLE + SHARE) * overlap_bound(x, y, a, b) >= SHARE * (a + b) for a, b, x, y in rows]
        yield batch.select(["src", "dst"]).filter(pa.array(ok, pa.bool_()))


def _components(edges: DataFrame) -> DataFrame:
    nodes = edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id")))
    return connected_components(nodes, edges)


def _verified_links(docs: DataFrame, sets: DataFrame, bundles: DataFrame) -> DataFrame:
    """Exact links inside each bundle, thinned to edges that connect the same documents."""
    members = sets.join(bundles.withColumnRenamed("id", "key"), "key").select(
        "key", "first", "n_shingles", F.col("component").alias("bundle")
    )
    volume = members.groupBy("bundle").agg(F.count("*").alias("docs"), F.sum("n_shingles").alias("shingles"))
    volume = volume.where("docs > 1").select(
        "bundle",
        F.greatest(F.ceil(F.col("docs") / BLOCK_DOCS), F.ceil(F.col("shingles") / BLOCK_SHINGLES)).alias("blocks"),
    )
    members = members.join(volume, "bundle").select(
        "bundle", "blocks", F.col("key").alias("want"), F.col("first.doc_id").alias("_id"), F.col("first.text_hash").alias("_hash")
    )
    same_row = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    read = docs.join(members, same_row).select("text", "bundle", "blocks", "want").mapInArrow(
        _read_sets, "bundle long, blocks long, block long, key long, shingles binary"
    )
    # Each block meets every other once: as the lower block of a pair, or as the higher one.
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    return (
        read.select("*", other)
        .select(
            "bundle",
            F.least("block", "other").alias("low"),
            F.greatest("block", "other").alias("high"),
            "block",
            "key",
            "shingles",
        )
        .repartition("bundle", "low", "high")
        .sortWithinPartitions("bundle", "low", "high", "key")
        .mapInArrow(_link_groups, "src long, dst long")
    )


def _read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_chunks(batches):
        sets = shingle_sets(part["text"].to_pylist())
        want, blocks = part["want"].to_pylist(), part["blocks"].to_pylist()
        right = [len(s) > 0 and _set_key(s) == w for s, w in zip(sets, want, strict=True)]
        out = pa.RecordBatch.from_arrays(
            [
                part["bundle"],
                part["blocks"],
                pa.array([w % b for w, b in zip(want, blocks, strict=True)], pa.int64()),
                part["want"],
                pa.array([s.tobytes() for s in sets], pa.binary()),
            ],
            names=["bundle", "blocks", "block", "key", "shingles"],
        )
        yield out.filter(pa.array(right, pa.bool_()))


def _link_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in sorted_groups(batches, ["bundle", "low", "high"]):
        table = table.combine_chunks()
        starts = group_starts([table[c].combine_chunks() for c in ("bundle", "low", "high")])
        key, block, low, high = (table[c].to_numpy() for c in ("key", "block", "low", "high"))
        shingles = table["shingles"]
        src, dst = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for a, b in zip(starts, np.r_[starts[1:], len(key)], strict=True):
            keys, first = np.unique(key[a:b], return_index=True)
            sets = [np.frombuffer(shingles[int(a + i)].as_py(), dtype=np.uint64) for i in first]
            side = None if low[a] == high[a] else block[a:b][first] == low[a]
            label = linked_groups(sets, side)
            src.append(keys)
            dst.append(keys[label])
        src, dst = np.concatenate(src), np.concatenate(dst)
        yield pa.RecordBatch.from_arrays([pa.array(src[src != dst]), pa.array(dst[src != dst])], names=["src", "dst"])


def linked_groups(sets: list[np.ndarray], side: np.ndarray | None = None) -> np.ndarray:
    """For each set the lowest number of a set that it reaches over exact links.

    With ``side``, only pairs from different sides are compared.
    """
    m = len(sets)
    label = np.arange(m)
    if m < 2:
        return label
    size = np.fromiter(map(len, sets), np.int64, m)
    token, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(label, size)
    shared = times[column] > 1
    number = np.cumsum(times > 1) - 1
    owner, column = owner[shared], number[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    width = max(64, min(4096, 4_000_000 // m))
    both = np.zeros((m, m), dtype=np.float64)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        i, j = np.searchsorted(column, (low, low + width))
        part = np.zeros((m, width), dtype=np.float32)
        part[owner[i:j], column[i:j] - low] = 1
        both += part @ part.T
    link = WHOLE * both >= SHARE * (size[:, None] + size[None, :] - both)
    if side is not None:
        link &= side[:, None] != side[None, :]
    np.fill_diagonal(link, True)
    while True:
        lowest = np.where(link, label[None, :], m).min(axis=1)
        lowest = np.minimum(lowest, lowest[lowest])
        if (lowest == label).all():
            return label
        label = lowest
