"""Group spelling variants: for every word of a corpus, the much more frequent word next to it.

Two words are near when one inserted, deleted or replaced letter turns one into the other. All
near pairs are found without comparing words with each other. Every beginning of a word is a node
of a trie, and every ending a node of the trie of reversed words. A node's number follows from its
parent's number and its letter, so all tasks number alike without sharing a dictionary. Cutting a
word in two at each position, with one letter skipped or none, gives pairs of node numbers:

- a letter skipped in both words: the words differ in that letter at most;
- a letter skipped in one word only: the other word lacks it.

Words that share a pair meet in a group no larger than the alphabet. Different nodes can have equal
numbers, though hardly ever do, so each pair of words is checked once at the end.

A word's form is the near word with the largest count, if that is at least twice its own; its root
is where the forms lead in the end.

Defined results for odd input: null and empty texts have no words; repeated rows count again; very
long words take time and memory in proportion to their length; other columns are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrow_groups import text_chunks
from starloom.session import shared_dir

MIN_LETTERS, MIN_COUNT = 5, 3
#: How much more frequent than a word its form must be.
TIMES = 2
#: Different words that a task counts before it passes the counts on.
HELD_WORDS = 200_000
_BASE, _PRIME = 0x9E3779B97F4A7C1, (1 << 61) - 1


def words_of(text: str | None, min_letters: int = 1) -> list[str]:
    """Runs of so many Latin letters or more, with A-Z in lower case."""
    return re.findall(f"[a-zÀ-ÿ]{{{min_letters},}}", (text or "").encode("utf-8", "replace").lower().decode())


def word_counts(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n`` of all words in ``text`` that are long and frequent enough."""

    def flush(seen: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], names=["word", "n"]
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for part in text_chunks(batches):
            for text in part["text"].to_pylist():
                seen.update(words_of(text, min_letters))
            if len(seen) > HELD_WORDS:
                yield flush(seen)
                seen.clear()
        yield flush(seen)

    counts = docs.select(F.col("text").cast("string")).mapInArrow(count, "word string, n long")
    return (
        counts.groupBy("word")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= min_count)
    )


def trie_nodes(letters: str) -> list[int]:
    """Numbers of the nodes on a word's way through the trie, from the root on."""
    return list(accumulate(map(ord, letters), lambda parent, letter: (parent * _BASE + letter) % _PRIME, initial=1))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Node pairs around each letter of a word, and around each gap between letters."""
    for part in text_chunks(batches, "word", 100_000):
        ids, at, before, after, skip = [], [], [], [], []
        for number, word in zip(part["id"].to_pylist(), part["word"].to_pylist(), strict=True):
            begins, ends = trie_nodes(word), trie_nodes(word[::-1])[::-1]
            ids += [number] * (2 * len(word) + 1)
            at += [*range(len(word)), *range(len(word) + 1)]
            before += begins[:-1] + begins
            after += ends[1:] + ends
            skip += [1] * len(word) + [0] * (len(word) + 1)
        columns = (ids, pa.int64()), (at, pa.int32()), (before, pa.int64()), (after, pa.int64()), (skip, pa.int32())
        yield pa.RecordBatch.from_arrays([pa.array(*c) for c in columns], names=["id", "at", "before", "after", "skip"])


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``id``, ``near`` of words at one edit from each other, each way round once.

    Takes ``id`` and ``word``, both unique."""
    cuts = words.select("id", "word").mapInArrow(_cut, "id long, at int, before long, after long, skip int")
    groups = cuts.groupBy("at", "before", "after").agg(F.collect_list(F.struct("id", "skip")).alias("all"))
    pairs = (
        groups.where(F.size("all") > 1)
        .select("at", F.explode("all").alias("one"), "all")
        .select("at", "one", F.explode("all").alias("two"))
        .where("one.id <> two.id AND one.skip + two.skip > 0")
        .select(F.col("one.id").alias("id"), F.col("two.id").alias("near"), "at", "one.skip", F.col("two.skip").alias("other_skip"))
        .dropDuplicates(["id", "near"])
    )
    here, there = words.select("id", "word"), words.select(F.col("id").alias("near"), F.col("word").alias("other"))
    # Equal but for the skipped letters.
    checked = pairs.join(here, "id").join(there, "near").where(
        "left(word, at) = left(other, at) AND substr(word, at + skip + 1) = substr(other, at + other_skip + 1)"
    )
    return checked.select("id", "near")


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``form`` to its end, twice as far in every round.

    Counts double at least from form to form, so even the longest way takes six rounds."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("ahead"))
        far = roots.join(ahead, "root", "left").checkpoint()
        if far.where("ahead IS NOT NULL").isEmpty():
            return roots
        roots = far.select("word", F.coalesce("ahead", "root").alias("root"))


def spelling_variants(words: DataFrame) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of every word in ``words``.

    Takes unique ``word`` with its count ``n``."""
    shared_dir(words.sparkSession)
    # Stored, so that a task that runs again finds the same ids.
    words = words.select(F.monotonically_increasing_id().alias("id"), "word", "n").checkpoint()
    others = words.select(F.col("id").alias("near"), F.struct((-F.col("n")).alias("less"), "word").alias("other"))
    best = near_words(words).join(others, "near").groupBy("id").agg(F.count("*").alias("n_near"), F.min("other").alias("best"))
    top = F.when(-F.col("best.less") >= TIMES * F.col("n"), F.col("best"))
    found = words.join(best, "id", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        top["word"].alias("form"), (-top["less"]).alias("form_n"),
    ).checkpoint()
    return found.join(_roots(found.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
