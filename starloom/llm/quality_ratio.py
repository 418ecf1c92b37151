"""Keep documents whose n-grams look like trusted text rather than like the raw corpus.

Pairs of neighbouring tokens (words, numbers and runs of symbols) are hashed into slots. Two
multinomials over the slots are counted, one over trusted documents and one over the whole
corpus. A document's score is the log-likelihood ratio of the two over its n-grams, divided by
their number. The threshold lies a little below nearly all scores of trusted documents that were not
counted, so it is the same on every run. Fixed rules on length and repetition come first.

The trusted side is fitted on at most ``trusted_docs`` documents, chosen by a hash of their id;
the corpus side counts every document.

Defined results for odd input: a null text has no words and fails; repeated rows each get a
result; without any trusted document only the fixed rules decide. Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.text import SPACE, clean, let, word_count, words
from starloom.session import shared_dir

SLOTS = 1 << 14
TRUSTED_DOCS = 50_000
#: Share of trusted documents that may fall below the threshold.
TRUSTED_LOSS = 0.005
#: How far below that quantile the threshold lies, as a share of the quantile's distance to the median.
MARGIN = 0.25
MIN_WORDS = 20
#: Built by doubling three times.
WINDOW = 8
MAX_REPEAT_PERCENT = 30
_TOKEN = r"\p{L}+|\p{N}+|[^\p{L}\p{N}\s]+"


def gram_slots(text: Column) -> Column:
    """Slots of a text's pairs of neighbouring tokens."""

    def slots(t):
        second = F.slice(t, 2, F.greatest(F.size(t), F.lit(1)))
        pairs = F.zip_with(t, second, lambda a, b: F.pmod(F.hash(a, b), F.lit(SLOTS)))
        # The last token has no right neighbour; its pair is cut off again.
        return F.slice(pairs, 1, F.greatest(F.size(t) - 1, F.lit(0)))

    return let(F.regexp_extract_all(clean(text), F.lit(_TOKEN), F.lit(0)), slots)


def repeated_words(found: Column) -> Column:
    """How many words lie in a window of eight words that the text holds more than once."""
    window = WINDOW

    def covered(sorted_windows):
        last = F.size(sorted_windows) - 1

        def again(w, i):
            before = (i > 0) & (w["hash"] == F.get(sorted_windows, i - 1)["hash"])
            return before | ((i < last) & (w["hash"] == F.get(sorted_windows, i + 1)["hash"]))

        starts = F.sort_array(F.transform(F.filter(sorted_windows, again), lambda w: w["at"]))
        nothing = F.struct(F.lit(0).alias("words"), F.lit(0).alias("reach"))

        def add(seen, at):
            end = at + window
            return F.struct((seen["words"] + end - F.greatest(at, seen["reach"])).alias("words"), end.alias("reach"))

        return F.aggregate(starts, nothing, add, lambda seen: seen["words"])

    def doubled(hashes, width):
        # Hashes of twice the width, from each hash and the one `width` places on.
        right = F.slice(hashes, width + 1, F.size(hashes))
        both = F.zip_with(hashes, right, lambda a, b: F.xxhash64(a, b))
        return F.slice(both, 1, F.size(hashes) - width)

    def windows(hashes):
        return let(let(doubled(hashes, 1), lambda h: doubled(h, 2)), lambda h: doubled(h, 4))

    def count(hashes):
        placed = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(F.sort_array(placed), covered))

    hashed = F.transform(found, lambda w: F.xxhash64(w))
    return F.when(F.size(found) <= window, 0).otherwise(let(let(hashed, windows), count)).cast("long")


def base_measures(docs: DataFrame) -> DataFrame:
    """Add the counts that the fixed rules use, and ``base_failed``."""
    text = clean(F.col("text"))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{SPACE}]"))
    counts = let(
        words(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n"),
            F.length(F.array_join(w, "")).cast("long").alias("chars"),
            repeated_words(w).alias("again"),
        ),
    )
    return (
        docs.withColumn("_counts", counts)
        .withColumn("n_words", F.col("_counts.n"))
        .withColumn("word_chars", F.col("_counts.chars"))
        .withColumn("n_symbols", F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"))
        .withColumn("n_dup_lines", let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"))
        .withColumn("n_repeat_words", F.col("_counts.again"))
        .withColumn(
            "base_failed",
            (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEAT_PERCENT),
        )
        .drop("_counts")
    )


def slot_weights(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """One row: for every slot the log ratio of its trusted and its raw share, add-one smoothed."""
    marked = docs.join(F.broadcast(trusted.withColumn("trusted", F.lit(1))), "doc_id", "left")
    counts = (
        marked.select(F.coalesce("trusted", F.lit(0)).alias("trusted"), F.explode(gram_slots(F.col("text"))).alias("slot"))
        .groupBy("slot")
        .agg(F.count(F.lit(1)).alias("raw"), F.sum("trusted").alias("good"))
    )
    every = docs.sparkSession.range(SLOTS).select(F.col("id").cast("int").alias("slot")).join(counts, "slot", "left")
    filled = every.select("slot", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("raw", "good")])
    return (
        filled.agg(
            F.sort_array(F.collect_list(F.struct("slot", "raw", "good"))).alias("slots"),
            F.log(F.sum("raw") + SLOTS).alias("all_raw"),
            F.log(F.sum("good") + SLOTS).alias("all_good"),
        )
        .select(
            F.transform(
                "slots",
                lambda s: F.log(s["good"] + 1) - F.log(s["raw"] + 1) - F.col("all_good") + F.col("all_raw"),
            ).alias("weights")
        )
        .checkpoint()
    )


def quality_rules(docs: DataFrame, labels: DataFrame, trusted_docs: int = TRUSTED_DOCS) -> DataFrame:
    """Measures, ``score`` and ``kept`` of every document.

    ``labels`` marks trusted documents by ``quality`` 1.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    trusted = (
        labels.where("quality = 1").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(trusted_docs)
    ).checkpoint()
    # The weights are one constant for the whole job; the optimizer moves them into the sum.
    counted = F.pmod(F.xxhash64("doc_id", F.lit("counted")), F.lit(4)) > 0
    weights = slot_weights(docs, trusted.where(counted)).scalar()
    docs = docs.withColumn("_weights", weights)

    def ratio(slots):
        total = F.aggregate(slots, F.lit(0.0), lambda s, slot: s + F.get(F.col("_weights"), slot))
        return F.when(F.size(slots) > 0, total / F.size(slots))

    score = let(gram_slots(F.col("text")), ratio)
    least = (
        docs.drop("_weights")
        .join(F.broadcast(trusted.where(~counted)), "doc_id", "left_semi")
        .where(word_count(F.col("text")) >= MIN_WORDS)  # shorter ones fail anyway
        .withColumn("_weights", weights)
        .select(score.alias("score"))
        .agg(F.percentile("score", F.lit(TRUSTED_LOSS)).alias("low"), F.percentile("score", F.lit(0.5)).alias("middle"))
        .select((F.col("low") - MARGIN * (F.col("middle") - F.col("low"))).alias("least"))
        .checkpoint()
        .scalar()
    )
    judged = base_measures(docs.withColumn("score", score).drop("_weights"))
    passed = F.coalesce(F.col("score") >= least, F.lit(True))
    return judged.withColumn("kept", ~F.col("base_failed") & passed).drop("text")
