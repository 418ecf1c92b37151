"""Find secrets in texts: keys, tokens and passwords.

Fixed patterns give base spans. Other long strings that mix letters and digits take a battery of
randomness tests for the encoding they seem to have (hexadecimal, base32 or base64): chi-squared
uniformity of the alphabet, a runs test and serial correlation. The combined score is high for
random strings and low for written ones.

How high a score must be is set by controlling false discoveries per band of string length. Each
candidate is matched with a decoy of the same length made of ordinary words near it. In a band,
the threshold is the lowest at which decoys that pass are at most 1% of the candidates that pass.

Positions count code points; ends are exclusive. A null text is empty and has no spans; repeated
rows each get their result; columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrow_groups import text_chunks
from starloom.session import shared_dir

KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
# After "=" a value starts; "=" ends a string only as padding, when no value follows.
_STRING = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}(?:={1,2}(?![A-Za-z0-9+/_=-]))?")
_WORD = re.compile(r"[^\W\d_]+")
_ALPHABETS = (
    "0123456789abcdef",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
)
FALSE_SHARE = 0.01
BINS = 100
#: Upper string lengths of the bands, the last one open.
BANDS = (20, 24, 32, 48, 64)
_SPAN = "array<struct<start:int,kind:int,end:int>>"
_TESTED = "array<struct<start:int,kind:int,end:int,band:int,score:int,decoy:int>>"


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of what the fixed patterns find, sorted."""
    found = []
    if "=" in text or ":" in text:
        found += [(*m.span(), 0) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(*m.span(), 1) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(*m.span(), 2) for m in _HEX.finditer(text)]
    return sorted((start, kind, end) for start, end, kind in found)


def randomness(string: str) -> float:
    """0 to 1: how well a string passes for random in the smallest alphabet that holds it."""
    s = string.rstrip("=").replace("-", "+").replace("_", "/")
    alphabet = next((a for a in _ALPHABETS if set(s) <= set(a)), _ALPHABETS[-1])
    x = np.array([alphabet.find(c) for c in s], dtype=float)
    n, size = len(x), len(alphabet)
    if n < 2:
        return 0.0
    # Uniformity: symbols in as many equal bins as leave about four expected in each.
    bins = max(2, min(size, n // 4))
    seen = np.bincount((x * bins // size).astype(int), minlength=bins)
    chi = ((seen - n / bins) ** 2).sum() * bins / n
    free = bins - 1
    uniform = ((chi / free) ** (1 / 3) - (1 - 2 / (9 * free))) / math.sqrt(2 / (9 * free))
    # Runs above and below the middle of the alphabet, and correlation of neighbours.
    high = x >= size / 2
    above = int(high.sum())
    below = n - above
    expected = 1 + 2 * above * below / n
    spread = math.sqrt(max(1e-9, (expected - 1) * (expected - 2) / (n - 1)))
    runs = abs(1 + int((high[1:] != high[:-1]).sum()) - expected) / spread if above and below else 9.0
    moved = x - x.mean()
    serial = abs((moved[1:] * moved[:-1]).sum() / max(1e-9, (moved**2).sum())) * math.sqrt(n)
    # Written strings keep to one kind of character; random ones change it at almost every step.
    kinds = np.array([0 if c.isdigit() else 1 if c.islower() else 2 for c in s])
    shares = np.bincount([0 if c.isdigit() else 1 if c.islower() else 2 for c in alphabet], minlength=3) / size
    change = 1 - (shares**2).sum()
    steps = ((kinds[1:] != kinds[:-1]).sum() - (n - 1) * change) / math.sqrt((n - 1) * change * (1 - change))
    tails = [math.erfc(max(0.0, uniform) / 1.4142), math.erfc(runs / 1.4142), math.erfc(serial / 1.4142)]
    tails.append(math.erfc(max(0.0, -steps) / 1.4142))
    # Fisher's combination of the four tests, as an upper tail with eight degrees of freedom.
    half = -sum(math.log(max(t, 1e-300)) for t in tails)
    return math.exp(-half) * sum(half**k / math.factorial(k) for k in range(len(tails)))


def tested_strings(text: str, base: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int, int, int]]:
    """Strings that the fixed patterns leave, with band, score and decoy score in hundredths."""
    found = []
    # How far the base spans up to each one reach.
    starts, reach = [a for a, _, _ in base], list(accumulate((b for _, _, b in base), max))
    for m in _STRING.finditer(text):
        s, (start, end) = m[0], m.span()
        if not (any(c.isdigit() for c in s) and any(c.isalpha() for c in s)):
            continue
        before = bisect_left(starts, end)
        if before and reach[before - 1] > start:
            continue
        near = "".join(_WORD.findall(text[max(0, start - 4 * len(s)) : start] + " " + text[end : end + 4 * len(s)]))
        ascii_ = "".join(c for c in near if c.isascii()) or "words"
        decoy = (ascii_ * (len(s) // len(ascii_) + 1))[: len(s)]
        band = sum(len(s) > limit for limit in BANDS)
        found.append((start, 3, end, band, int(BINS * randomness(s)), int(BINS * randomness(decoy))))
    return found


def _scan(batches):
    for part in text_chunks(batches):
        texts = [t or "" for t in part["text"].to_pylist()]
        base = [base_spans(t) for t in texts]
        more = [tested_strings(t, b) for t, b in zip(texts, base, strict=True)]
        span = pa.struct([(n, pa.int32()) for n in ("start", "kind", "end")])
        tested = pa.struct([(n, pa.int32()) for n in ("start", "kind", "end", "band", "score", "decoy")])
        as_rows = lambda rows, kind: pa.array([[dict(zip(kind.names, r, strict=True)) for r in x] for x in rows], pa.list_(kind))
        yield pa.RecordBatch.from_arrays(
            [part["doc_id"], as_rows(base, span), as_rows(more, tested)], names=["doc_id", "base", "more"]
        )


def passing_scores(counts: list[tuple[int, int, int, int]]) -> list[int]:
    """Lowest accepted score per band, from (band, score, candidates, decoys)."""
    lowest = []
    for band in range(len(BANDS) + 1):
        real, fake = np.zeros(BINS + 1), np.zeros(BINS + 1)
        for b, score, n, decoys in counts:
            if b == band:
                real[score] += n
                fake[score] += decoys
        real, fake = real[::-1].cumsum()[::-1], fake[::-1].cumsum()[::-1]
        good = np.flatnonzero((real > 0) & (fake <= FALSE_SHARE * real))
        # At 5% of the scale, written strings pass only where a band has too few to tell.
        lowest.append(max(5, int(good[0])) if len(good) else BINS + 1)
    return lowest


def secret_report(docs: DataFrame) -> DataFrame:
    """Per row: spans of each base kind, a checksum of the base spans, and all spans as text."""
    shared_dir(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = rows.mapInArrow(_scan, f"doc_id long, base {_SPAN}, more {_TESTED}").checkpoint()
    each = found.select(F.explode("more").alias("m"))
    sides = each.select("m.band", F.col("m.score"), F.lit(1).alias("real"), F.lit(0).alias("fake")).unionByName(
        each.select("m.band", F.col("m.decoy").alias("score"), F.lit(0).alias("real"), F.lit(1).alias("fake"))
    )
    counts = sides.groupBy("band", "score").agg(F.sum("real").alias("real"), F.sum("fake").alias("fake")).collect()
    lowest = F.array(*[F.lit(x) for x in passing_scores([tuple(r) for r in counts])])
    more = F.filter("more", lambda m: m["score"] >= F.get(lowest, m["band"]))
    plain = F.transform(more, lambda m: F.struct(m["start"].alias("start"), m["kind"].alias("kind"), m["end"].alias("end")))
    names = F.array(*[F.lit(k) for k in KINDS])

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def number_of(kind):
        return F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(kind))).cast("long")

    return found.select(
        "doc_id",
        *[number_of(k).alias(f"n_{k}") for k in KINDS[:3]],
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.sort_array(F.concat("base", plain))).alias("spans"),
    )
