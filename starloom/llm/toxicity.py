"""Score texts for toxicity with a small convolutional classifier.

A word's embedding is the sum of hashed embeddings of the word and of its beginnings, so that
inflected forms share evidence. Filters over one, two and three neighbouring words are pooled by
their maximum over the text, and a linear layer turns the pooled values into a score. The
network is trained in numpy on a bounded sample of labelled texts; embeddings start from how much
more often a word part occurs in toxic texts.

Thresholds are calibrated by language, which is told from common function words of the text
itself, on labelled texts that training did not see. Scores are scaled so that 0.7 is the
threshold in every language.

Defined results for odd input: a null or empty text has the score of a text without evidence;
repeated rows score alike; without labels of both kinds every text scores 0. Columns other than
``doc_id`` and ``text`` are never inputs.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrow_groups import text_chunks
from starloom.llm.word_hashes import Words, byte_table
from starloom.session import shared_dir

#: At most so many labelled texts of each class, of at most so many characters, are learned from.
SAMPLE_TEXTS = 4000
SAMPLE_CHARS = 5000
THRESHOLD = 0.7
SLOTS = 1 << 18
DIM = 8
FILTERS = 4
WIDTHS = (1, 2, 3)
#: Beginnings of words, in bytes.
PREFIXES = (3, 4, 5, 6, 7, 8)
EPOCHS = 6
_WORD_BYTES = byte_table(bytes(b for b in range(128) if not chr(b).isalpha()))
#: Common words that tell a language.
FUNCTION_WORDS = {
    "en": "the and of to is that for with was are from this",
    "de": "der die das und ist den dem von zu mit für auf ein eine nicht",
    "fr": "le les des et du est dans pour par sur une qui pas avec",
    "es": "el los las y del en por con para una se su lo al",
}


def _slots(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Embedding slots of every word (words x parts, the whole word first) and text bounds."""
    words = Words([(t or "").lower().encode("utf-8", "replace") for t in texts], _WORD_BYTES)
    parts = [words.hashes(), *(words.hashes(n) for n in PREFIXES)]
    return np.stack([(p >> np.uint64(46)).astype(np.int32) for p in parts], axis=1), words.bounds


def _language_slots() -> np.ndarray:
    """For each slot the number of the language whose function word it holds, from 1; else 0."""
    table = np.zeros(SLOTS, dtype=np.int8)
    for number, words in enumerate(FUNCTION_WORDS.values(), 1):
        slots, _ = _slots(words.split())
        table[slots[:, 0]] = number
    return table


@dataclass
class Network:
    """Weights of the classifier and its threshold per language."""

    embeddings: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    output: np.ndarray
    shift: float
    thresholds: np.ndarray = field(default_factory=lambda: np.zeros(len(FUNCTION_WORDS) + 1))
    languages: np.ndarray = field(default_factory=_language_slots)

    def _responses(self, v: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Each filter's response at every word; 0 where its window leaves the text."""
        out = np.zeros((len(v), len(WIDTHS) * FILTERS), dtype=np.float32)
        for i, (width, f) in enumerate(zip(WIDTHS, self.filters, strict=True)):
            n = len(v) - width + 1
            if n <= 0:
                continue
            r = v[:n] @ f[0]
            for k in range(1, width):
                r += v[k : k + n] @ f[k]
            r += self.bias[i * FILTERS : (i + 1) * FILTERS]
            np.maximum(r, 0, out=r)
            for k in range(1, width):
                ends = bounds[1:] - k
                r[ends[(ends >= 0) & (ends < n)]] = 0
            out[:n, i * FILTERS : (i + 1) * FILTERS] = r
        return out

    def raw_scores(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Unscaled score and language number of each text."""
        slots, bounds = _slots(texts)
        pooled = np.zeros((len(texts), len(WIDTHS) * FILTERS), dtype=np.float32)
        language = np.zeros(len(texts), dtype=np.int64)
        full = np.flatnonzero(np.diff(bounds) > 0)
        if len(full):
            v = self.embeddings[slots[:, 0]]
            for k in range(1, slots.shape[1]):
                v += self.embeddings[slots[:, k]]
            pooled[full] = np.maximum.reduceat(self._responses(v, bounds), bounds[:-1][full])
            told = self.languages[slots[:, 0]]
            seen = [np.add.reduceat((told == i).astype(np.int64), bounds[:-1][full]) for i in range(1, len(FUNCTION_WORDS) + 1)]
            seen = np.stack(seen, axis=1)
            language[full] = np.where(seen.max(1) > 0, seen.argmax(1) + 1, 0)
        return pooled @ self.output + self.shift, language

    def scores(self, texts: Sequence[str | None]) -> np.ndarray:
        raw, language = self.raw_scores(texts)
        z = raw - self.thresholds[language] + math.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def trained_network(texts: list[str], toxic: np.ndarray, seed: int = 5) -> Network:
    """Train on three quarters of the texts and calibrate thresholds on the rest."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(texts))
    held = order[: len(texts) // 4]
    learn = order[len(texts) // 4 :]
    if len({*toxic[learn]}) < 2:
        held = learn = order
    network = _started([texts[i] for i in learn], toxic[learn], rng)
    prepared = [_slots([texts[i]])[0] for i in learn]
    step = [np.zeros_like(p) for p in (*network.filters, network.bias, network.output)]
    for epoch in range(EPOCHS):
        shuffled = rng.permutation(len(learn))
        for at in range(0, len(shuffled), 64):
            batch = shuffled[at : at + 64]
            _learn(network, [prepared[i] for i in batch], toxic[learn][batch], step, 0.05 / (1 + epoch))
    raw, language = map(np.concatenate, zip(*(network.raw_scores([texts[i] for i in part]) for part in _slices(held)), strict=True))
    network.thresholds[:] = _threshold(raw, toxic[held])
    for number in range(1, len(network.thresholds)):
        own = language == number
        if toxic[held][own].sum() >= 10 and (1 - toxic[held][own]).sum() >= 50:
            network.thresholds[number] = _threshold(raw[own], toxic[held][own])
    return network


def _slices(numbers: np.ndarray, size: int = 100) -> list[np.ndarray]:
    """Few texts at a time, so that memory for their words stays small."""
    return np.split(numbers, range(size, len(numbers), size))


def _started(texts: list[str], toxic: np.ndarray, rng: np.random.Generator) -> Network:
    """A network whose first dimension holds the log odds of each word part."""
    seen = np.zeros((2, SLOTS))
    for text, label in zip(texts, toxic, strict=True):
        seen[int(label), np.unique(_slots([text])[0])] += 1
    clean, bad = seen[0] / max(1, (toxic == 0).sum()), seen[1] / max(1, toxic.sum())
    floor = 2 / max(2, len(texts))
    odds = np.log((bad + floor) / (clean + floor))
    odds[seen[1] < 2] = np.minimum(odds[seen[1] < 2], 0)
    embeddings = np.zeros((SLOTS, DIM), dtype=np.float32)
    embeddings[:, 0] = np.clip(odds, -1, 4)
    known = seen.sum(0) > 0
    embeddings[known, 1:] = rng.normal(0, 0.05, (int(known.sum()), DIM - 1))
    filters = [rng.normal(0, 0.1, (w, DIM, FILTERS)).astype(np.float32) for w in WIDTHS]
    for f in filters:
        f[:, 0, :] = 0.3 / len(f)
    output = np.full(len(WIDTHS) * FILTERS, 0.3, dtype=np.float32)
    return Network(embeddings, filters, np.full(len(output), -0.5, dtype=np.float32), output, -2.0)


def _learn(network: Network, slots: list[np.ndarray], toxic: np.ndarray, step: list[np.ndarray], rate: float) -> None:
    """One gradient step: only the windows that win the pooling pass gradients on."""
    slots, toxic = zip(*[(s, t) for s, t in zip(slots, toxic, strict=True) if len(s)], strict=True) if any(map(len, slots)) else ((), ())
    if not slots:
        return
    bounds = np.r_[0, np.cumsum([len(s) for s in slots])]
    joined = np.concatenate(slots)
    v = network.embeddings[joined].sum(1)
    responses = network._responses(v, bounds)
    winner = np.stack([a + responses[a:b].argmax(0) for a, b in zip(bounds[:-1], bounds[1:], strict=True)])
    column = np.arange(responses.shape[1])
    pooled = responses[winner, column]
    z = pooled @ network.output + network.shift
    error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - np.array(toxic)) / len(slots)
    slopes = [np.zeros_like(f) for f in network.filters]
    back = (error[:, None] * network.output) * (pooled > 0)
    moved = np.zeros((0, DIM), dtype=np.float32)
    rows = np.zeros(0, dtype=np.int64)
    for i, width in enumerate(WIDTHS):
        part = slice(i * FILTERS, (i + 1) * FILTERS)
        for k in range(width):
            at = np.minimum(winner[:, part] + k, len(v) - 1)
            slopes[i][k] += np.einsum("tfd,tf->df", v[at], back[:, part])
            moved = np.concatenate([moved, (back[:, part, None] * network.filters[i][k].T[None]).reshape(-1, DIM)])
            rows = np.concatenate([rows, at.ravel()])
    for p, s, slope in zip(
        (*network.filters, network.bias, network.output), step, (*slopes, back.sum(0), pooled.T @ error), strict=True
    ):
        s *= 0.9
        s += slope
        p -= (rate * s).astype(np.float32)
    network.shift -= rate * float(error.sum())
    for k in range(joined.shape[1]):
        np.add.at(network.embeddings, joined[rows, k], -rate * moved.astype(np.float32))


def _threshold(raw: np.ndarray, toxic: np.ndarray) -> float:
    """Between the classes: where the fewest texts fall on the wrong side, in the widest gap."""
    order = np.argsort(raw)
    s, y = raw[order], toxic[order]
    # Wrongly accepted clean texts count double.
    wrong = np.r_[0, np.cumsum(y)] + 2 * np.r_[(1 - y)[::-1].cumsum()[::-1], 0]
    edges = np.r_[s[:1] - 1, s, s[-1:] + 1] if len(s) else np.array([0.0, 0.0])
    gap = np.diff(edges)
    best = np.flatnonzero(wrong == wrong.min())
    i = best[gap[best].argmax()]
    return float(edges[i] + edges[i + 1]) / 2


def _train(batches):
    """Train on all rows of the only task; gives the network in one piece, or nothing."""
    texts, toxic = [], []
    for batch in batches:
        texts += batch["text"].to_pylist()
        toxic += batch["toxic"].to_pylist()
    if len(set(toxic)) == 2:
        network = pickle.dumps(trained_network(texts, np.array(toxic)))
        yield pa.RecordBatch.from_arrays([pa.array([network], pa.binary())], names=["network"])


def learned_network(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_TEXTS) -> Broadcast:
    """Train on a sample of labelled documents chosen by a hash of their id.

    One task trains, so the driver only passes the network on: 9 MB, whatever the input. The result is
    empty when the labels are not of both kinds."""
    order = (F.xxhash64("doc_id"), "doc_id")
    known = labels.where("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int")).dropDuplicates(["doc_id"])
    # Long texts are left out whole, so twice the ids are drawn.
    picked = [known.where(F.col("toxic") == t).orderBy(*order).limit(2 * sample) for t in (0, 1)]
    rows = (
        docs.select("doc_id", "text")
        .where(F.length("text").between(1, SAMPLE_CHARS))
        .join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id")
    )
    rows = rows.checkpoint()
    found = [rows.where(F.col("toxic") == t).orderBy(*order).limit(sample) for t in (0, 1)]
    drawn = found[0].unionByName(found[1]).repartition(1).sortWithinPartitions("toxic", *order)
    trained = drawn.select("text", "toxic").mapInArrow(_train, "network binary").collect()
    return docs.sparkSession.sparkContext.broadcast(bytes(trained[0].network) if trained else b"")


@lru_cache(maxsize=1)
def _unpacked(network: bytes) -> Network | None:
    return pickle.loads(network) if network else None


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` of every document.

    ``labels`` are the rows to learn from: ``doc_id`` and ``toxic`` 0 or 1.
    """
    shared_dir(docs.sparkSession)
    learned = learned_network(docs, labels)

    def score(batches):
        network = _unpacked(learned.value)
        for part in text_chunks(batches):
            texts = part["text"].to_pylist()
            scores = network.scores(texts) if network else np.zeros(len(texts))
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(scores, pa.float64())], names=["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(score, "doc_id long, score double").withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int")
    )


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier does not reject, with all their columns."""
    shared_dir(docs.sparkSession)
    learned = learned_network(docs, labels)

    def keep(batches):
        network = _unpacked(learned.value)
        for part in text_chunks(batches):
            if network:
                part = part.filter(pa.array(network.scores(part["text"].to_pylist()) < THRESHOLD))
            yield part

    return docs.mapInArrow(keep, docs.schema)


def learning_labels(labels: DataFrame) -> DataFrame:
    """The labels to learn from: two thirds, by a checksum of the id. The rest are for testing."""
    return labels.where(~held_out())


def held_out():
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
