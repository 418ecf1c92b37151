"""Mix sources of documents to target weights, in words.

The words of a source, in order of document id, are packed into blocks of fixed length. The mix
is a list of slots. Each slot draws its output shard at random, so the number of slots that a
source gives to a shard is a multinomial draw with the source's total fixed; and each slot is
mapped to a block through a pseudorandom permutation of the source's block numbers. A source
whose target exceeds its size passes through all its blocks again with another permutation, so
no block is taken a second time before all were taken once. Slots and blocks are joined by
number, and the last slot of a source is cut short so that the target is met to the word.

Weights go to sources in code-point order (null last) and repeat. A target stops at ``cap``
times its source's size, and what is left over is shared again by weight.

Defined results for odd input: a null text has no words and is never taken; every row is a document
of its own, also when its ``doc_id`` is null or repeated. Rows are told apart by id, source and text,
and equal rows by a number. Other columns are kept by `mixed_documents` and ignored otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.text import clean, with_new_text, word_count, word_pieces
from starloom.session import shared_dir

WEIGHTS = (5, 2, 1)
SHARE = 1.5
CAP = 2
BLOCK_WORDS = 256
#: Slots per output shard, on average.
SHARD_SLOTS = 4096
SEED = 17
_ROUNDS = 12
_SPANS = 1024
#: What tells documents apart; ``copy`` numbers the rows that agree in the others.
_KEYS = ("doc_id", "source", "text_key", "copy")


def _same_document(left: str, right: str) -> Column:
    """The join condition on `_KEYS` of two aliased sides."""
    doc, source, text, copy = [(F.col(f"{left}.{k}"), F.col(f"{right}.{k}")) for k in _KEYS]
    return doc[0].eqNullSafe(doc[1]) & source[0].eqNullSafe(source[1]) & (text[0] == text[1]) & (copy[0] == copy[1])


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``text_key``, ``copy`` and ``size`` in words of each document, stored once."""
    shared_dir(docs.sparkSession)
    return (
        docs.select(
            F.col("doc_id").cast("long"),
            F.col("source").cast("string"),
            word_count(F.col("text")).alias("size"),
            F.xxhash64(clean(F.col("text"))).alias("text_key"),
        )
        .groupBy("doc_id", "source", "text_key")
        .agg(F.min("size").alias("size"), F.count(F.lit(1)).alias("copies"))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
        .select(*_KEYS, "size")
        .checkpoint()
    )


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE, cap: float = CAP) -> DataFrame:
    """One row per source: ``source``, ``source_size`` and ``target``, both in words.

    Sources are capped in the order in which they fill up, so the share per weight is known
    from running sums over the sources.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    listed = F.array(*[F.lit(float(w)) for w in weights])
    fills = F.col("source_size") * cap / F.col("weight")
    every = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    after = Window.orderBy("fills_at", F.col("source").asc_nulls_last()).rowsBetween(0, Window.unboundedFollowing)
    before = Window.orderBy("fills_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    goal = F.least(F.sum("source_size").over(every) * share, F.sum("source_size").over(every) * float(cap))
    # The share per weight if exactly the sources before this one are capped.
    left = goal - F.coalesce(F.sum(F.col("source_size") * float(cap)).over(before), F.lit(0.0))
    per_weight = left / F.sum("weight").over(after)
    return (
        totals.withColumn("weight", F.element_at(listed, (rank % len(weights) + 1).cast("int")))
        .withColumn("fills_at", fills)
        .withColumn("per_weight", per_weight)
        .withColumn("open", F.when(F.col("fills_at") > F.col("per_weight"), F.struct("fills_at", "per_weight")))
        .withColumn("level", F.min("open").over(every)["per_weight"])
        .select(
            "source",
            "source_size",
            # Without a level every source is full, and `least` skips the null.
            F.least(F.col("level") * F.col("weight"), F.col("source_size") * float(cap)).alias("target"),
        )
    )


def _permuted(i: Column, n: Column, salt: Column) -> Column:
    """A pseudorandom permutation of 0..n-1: rounds that swap a number with a partner or not."""

    def swap(at, round_):
        partner = F.pmod(F.pmod(F.xxhash64(salt, round_), n) - at, n)
        return F.when(F.xxhash64(salt, round_, F.greatest(at, partner)) % 2 == 0, partner).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), i, swap)


def _word_starts(sizes: DataFrame) -> DataFrame:
    """Add ``first``: the number of words before a document in its source.

    Documents are dealt into spans of each source, so that no task orders a whole source.
    """
    dealt = sizes.withColumn("span", F.pmod(F.xxhash64("doc_id", "text_key", "copy"), F.lit(_SPANS)))
    spans = dealt.groupBy("source", "span").agg(F.sum("size").alias("words"))
    ahead = Window.partitionBy("source").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select(
        F.col("source").alias("s"), F.col("span").alias("k"), F.coalesce(F.sum("words").over(ahead), F.lit(0)).alias("base")
    )
    within = Window.partitionBy("source", "span").orderBy("doc_id", "text_key", "copy").rowsBetween(Window.unboundedPreceding, -1)
    return (
        dealt.withColumn("ahead", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(spans, F.col("source").eqNullSafe(F.col("s")) & (F.col("span") == F.col("k")))
        .select(*_KEYS, "size", (F.col("base") + F.col("ahead")).alias("first"))
    )


def drawn_slots(targets: DataFrame, block_words: int = BLOCK_WORDS, seed: int = SEED) -> DataFrame:
    """The slots of the mix: ``source``, ``block``, ``pass``, ``shard`` and the words to ``take``."""
    size, words = F.col("source_size"), F.round("target").cast("long")
    total = F.sum(words).over(Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    passes = (
        targets.where("source_size > 0")
        .withColumn("shards", F.ceil(total / (block_words * SHARD_SLOTS)))
        .withColumn("pass", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil(words / size) - 1, F.lit(0)))))
        .withColumn("words", F.least(size, words - F.col("pass") * size))
        .where("words > 0")
    )
    # Slots are made in two steps, so that one row never expands to all slots of a large source.
    step = 1 << 14
    runs = passes.withColumn(
        "run", F.explode(F.sequence(F.lit(0), F.floor((F.ceil(F.col("words") / block_words) - 1) / step)))
    ).repartition(int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions")), "source", "pass", "run")
    last = F.least((F.col("run") + 1) * step, F.ceil(F.col("words") / block_words)) - 1
    slots = runs.withColumn("slot", F.explode(F.sequence(F.col("run") * step, last)))
    whole = F.floor(size / block_words)
    salt = F.xxhash64(F.lit(seed), "source", "pass")
    return slots.select(
        "source",
        F.when(F.col("slot") < whole, _permuted(F.col("slot"), whole, salt)).otherwise(whole).alias("block"),
        "pass",
        F.pmod(F.xxhash64(salt, "slot", F.lit("shard")), F.col("shards")).alias("shard"),
        F.least(F.lit(block_words), F.col("words") - F.col("slot") * block_words).alias("take"),
    )


def mixed_pieces(sizes: DataFrame, targets: DataFrame, block_words: int = BLOCK_WORDS, seed: int = SEED) -> DataFrame:
    """What the mix takes: words ``start`` to ``start + words`` of a document, with shard and pass."""
    blocks = (
        _word_starts(sizes)
        .where("size > 0")
        .withColumn(
            "block",
            F.explode(
                F.sequence(F.floor(F.col("first") / block_words), F.floor((F.col("first") + F.col("size") - 1) / block_words))
            ),
        )
        .withColumn("at", F.greatest(F.col("block") * block_words, "first"))
        .withColumn("end", F.least((F.col("block") + 1) * block_words, F.col("first") + F.col("size")))
    )
    slots = drawn_slots(targets, block_words, seed).select(
        F.col("source").alias("s"), F.col("block").alias("b"), "pass", "shard", "take"
    )
    # Slots grow with the corpus, which the optimizer cannot see: never broadcast them.
    slots = slots.hint("merge")
    taken = F.least("end", F.col("block") * block_words + F.col("take")) - F.col("at")
    return (
        blocks.join(slots, (F.col("block") == F.col("b")) & F.col("source").eqNullSafe(F.col("s")))
        .select(
            *_KEYS,
            "block",
            "pass",
            "shard",
            (F.col("at") - F.col("first")).alias("start"),
            taken.alias("words"),
        )
        .where("words > 0")
    )


def mixing_report(docs: DataFrame) -> DataFrame:
    """Per document: its size, its source's size and target, and how many of its words are taken."""
    sizes = measured(docs)
    targets = source_targets(sizes).checkpoint()
    taken = mixed_pieces(sizes, targets).groupBy(*_KEYS).agg(F.sum("words").alias("taken"))
    per_source = targets.select(F.col("source").alias("s"), "source_size", "target")
    return (
        sizes.join(per_source, F.col("source").eqNullSafe(F.col("s")))
        .alias("all")
        .join(taken.alias("part"), _same_document("all", "part"), "left")
        .select("all.doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix as documents with the input's columns.

    A document appears once per pass that takes from it, with the text that the pass takes:
    all of it, or the pieces from the chosen blocks in order. ``n_chars`` follows the text.
    """
    sizes = measured(docs)
    targets = source_targets(sizes).checkpoint()
    plan = (
        mixed_pieces(sizes, targets)
        .groupBy(*_KEYS, "pass")
        .agg(F.sort_array(F.collect_list(F.struct("start", "words"))).alias("parts"), F.sum("words").alias("taken"))
        .groupBy(*_KEYS)
        .agg(F.collect_list(F.struct("parts", "taken")).alias("passes"))
    )
    equal = Window.partitionBy("doc_id", "source", "text_key").orderBy(F.lit(1))
    # The input's own columns stay inside one, where they can't clash with those made here.
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_doc")
    rows = (
        docs.select(whole, F.col("doc_id").cast("long"), F.col("source").cast("string"), "text")
        .withColumn("text_key", F.xxhash64(clean(F.col("text"))))
        .withColumn("copy", F.row_number().over(equal))
        .alias("all")
        .join(plan.alias("part"), _same_document("all", "part"))
        .withColumn("_size", word_count(F.col("text")))
        .withColumn("_pass", F.explode("passes"))
    )

    def cut(pieces):
        def part(p):
            # White space after the last word goes with that word.
            last = (p["start"] + p["words"] == F.col("_size")).cast("int")
            return F.array_join(F.slice(pieces, (p["start"] + 1).cast("int"), (p["words"] + last).cast("int")), "")

        return F.array_join(F.transform(F.col("_pass.parts"), part), "")

    pieces = F.transform(F.array(word_pieces(F.col("text"))), cut)[0]
    text = F.when(F.col("_pass.taken") == F.col("_size"), F.col("text")).otherwise(pieces)
    return with_new_text(rows.withColumn("text", text), docs)
