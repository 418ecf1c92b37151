"""Find and mask personal data in texts.

Strict patterns give base spans: e-mail addresses, IP addresses, card numbers and international
phone numbers. Looser patterns give candidates for more: local phone numbers, bank accounts and
social security numbers. Four labelers vote on each span: its strict form, a gazetteer of known
beginnings and endings, cue words before it, and whether it stands alone. Expectation
maximisation over the counts of vote patterns estimates how reliable each labeler is and how
likely each pattern marks personal data. A logistic classifier is then trained on these
likelihoods with the votes and the kind of span as features, and candidates that it accepts are
added. Base spans always stay.

Positions count code points; ends are exclusive. Matches are leftmost and do not overlap within
a kind.

Defined results for odd input: a null text is empty and has no spans; repeated rows each get
their result; other columns are kept by `masked` and ignored otherwise.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.text import blocks, clean, let, piece, running, with_new_text

_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
_IP = r"[0-9]++(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)"
_CARD = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

#: Kinds in the order in which spans of one start are listed: pattern and characters it needs.
BASE = {"email": (_EMAIL, "@"), "ip": (_IP, r"[0-9]\.[0-9]"), "card": (_CARD, "[0-9]"), "phone": (_PHONE, r"\+[0-9]")}
MORE = {
    "local_phone": (r"(?<![0-9A-Za-z+().-])\(?[0-9]{3}\)?[\x20-][0-9]{3}-[0-9]{4}(?![0-9A-Za-z-])", "[0-9]-[0-9]"),
    "iban": (r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}(?![0-9A-Za-z])", "[A-Z]{2}[0-9]{2}"),
    "ssn": (r"(?<![0-9A-Za-z-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9A-Za-z-])", "-[0-9]{2}-"),
}
KINDS = [*BASE, *MORE]
#: Well-formed spans, by kind.
_FORM = {
    "email": r"^[A-Za-z0-9][A-Za-z0-9._%+-]*@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}$",
    "ip": rf"^{_BYTE}(?:\.{_BYTE}){{3}}$",
    "card": r"^(?:[0-9]{12,19}|[0-9]{4}(?:[\x20-][0-9]{4}){2,3}(?:[\x20-][0-9]{1,3})?)$",
    "phone": r"^\+[0-9]{1,3}(?:[\x20.-]?\(?[0-9]{2,4}\)?)+$",
    "local_phone": r"^(?:\([0-9]{3}\)\x20|[0-9]{3}-)[0-9]{3}-[0-9]{4}$",
    "iban": r"^[A-Z]{2}[0-9]{2}(?:[A-Z0-9]+|(?:\x20[A-Z0-9]{4})+)$",
    "ssn": r"^[0-9]{3}-[0-9]{2}-[0-9]{4}$",
}
#: Known endings of mail domains, beginnings of card numbers, country codes and area numbers.
_KNOWN = {
    "email": r"(?i)\.(?:com|org|net|edu|gov|info|io|de|fr|es|it|nl|ch|at|eu|uk|us|ca|au|br|mx|jp|cn|in)$",
    "ip": r"^(?!0+\.|127\.|255\.|22[4-9]\.|2[3-5][0-9]\.)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6)",
    "phone": r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9][0-9]{2})",
    "local_phone": r"^\(?[2-9][0-9]{2}\)?[\x20-][2-9]",
    "iban": r"^(?:AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE)",
    "ssn": r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)",
}
_CUE = (
    r"(?i)(?:mail|contact|kontakt|contacto|phone|tele?f|tel\b|call|mobile|handy|fax|card|visa|carte|tarjeta|karte"
    r"|iban|konto|account|compte|cuenta|ssn|social security|\bip\b|address|adresse)"
)
CUE_CHARS = 40
LABELERS = 4
MIN_PROBABILITY = 0.5


def _luhn(hit: Column) -> Column:
    digits = F.reverse(F.regexp_replace(hit, "[^0-9]", ""))

    def value(i):
        digit = F.substring(digits, i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).when(digit > 4, digit * 2 - 9).otherwise(digit * 2)

    total = F.aggregate(F.transform(F.sequence(F.lit(1), F.length(digits)), value), F.lit(0), lambda a, b: a + b)
    return F.when(F.length(digits).between(12, 19), total % 10 == 0).otherwise(F.lit(False))


def _valid(kind: str, hit: Column) -> Column:
    if kind == "ip":
        return hit.rlike(_FORM["ip"])
    if kind == "card":
        return _luhn(hit)
    if kind == "phone":
        return F.length(F.regexp_replace(hit, "[^0-9]", "")).between(9, 15)
    return F.lit(True)


_SPAN = "array<struct<start:int,kind:int,end:int,hit:string>>"


def _spans_of(text: Column, kind: str, pattern: str, needs: str) -> Column:
    """Valid matches of one kind with their places, from the matches and the gaps between them."""
    number = KINDS.index(kind)

    def place(both):
        gaps, hits = both["gaps"], both["hits"]
        sizes = F.transform(hits, lambda h, i: F.length(F.get(gaps, i)) + F.length(h))

        def span(before):
            def at(h, i):
                start = F.get(before, i) + F.length(F.get(gaps, i))
                return F.struct(start.alias("start"), F.lit(number).alias("kind"), (start + F.length(h)).alias("end"), h.alias("hit"))

            return F.transform(hits, at)

        return let(running(sizes, F.lit(0), lambda x, y: x + y), span)

    both = F.struct(
        F.split(text, pattern).alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hits")
    )
    found = F.filter(let(both, place), lambda s: _valid(kind, s["hit"]))
    return F.when(text.rlike(needs), found).otherwise(F.array().cast(_SPAN))


def with_spans(docs: DataFrame) -> DataFrame:
    """Add ``base`` and ``more``: arrays of the base spans and of the further candidates."""
    text = clean(F.col("text"))
    base = F.sort_array(F.concat(*[_spans_of(text, k, *v) for k, v in BASE.items()]))
    more = F.concat(*[_spans_of(text, k, *v) for k, v in MORE.items()])
    free = F.when(F.size("_more") == 0, F.col("_more")).otherwise(_apart(F.col("base"), F.col("_more")))
    return docs.withColumn("base", base).withColumn("_more", more).withColumn("more", free).drop("_more")


def _apart(base: Column, more: Column) -> Column:
    """The candidates that overlap no base span."""
    far = 2**31 - 1

    def is_base(s):
        return s["kind"] < len(BASE)

    def of(spans):
        ends = F.transform(spans, lambda s: F.when(is_base(s), s["end"]).otherwise(0))
        starts = F.reverse(F.transform(spans, lambda s: F.when(is_base(s), s["start"]).otherwise(far)))
        both = F.struct(
            running(ends, F.lit(0), F.greatest).alias("reach"), F.reverse(running(starts, F.lit(far), F.least)).alias("next")
        )
        return let(both, lambda b: F.filter(
            spans, lambda s, i: ~is_base(s) & (F.get(b["reach"], i) <= s["start"]) & (F.get(b["next"], i) >= s["end"])
        ))

    return let(F.sort_array(F.concat(base, more)), of)


def _votes(parts: Column, span: Column) -> Column:
    """The labelers' votes on a span of a text in blocks, as an array of 0 and 1."""

    def by_kind(patterns):
        told = F.lit(False)
        for kind, pattern in patterns.items():
            told = F.when(span["kind"] == KINDS.index(kind), span["hit"].rlike(pattern)).otherwise(told)
        return told

    ahead = F.greatest(span["start"] - CUE_CHARS, F.lit(0))
    before = piece(parts, ahead, span["start"] - ahead)
    around = F.concat(F.right(before, F.lit(1)), piece(parts, span["end"], F.lit(1)))
    votes = (
        by_kind(_FORM),
        by_kind(_KNOWN),
        before.rlike(_CUE),
        ~around.rlike(r"[\p{L}\p{N}_]"),
    )
    return F.array(*[v.cast("int") for v in votes])


def estimated_reliabilities(counts: list[tuple[int, tuple[int, ...], int]], rounds: int = 50) -> dict:
    """Probability that spans of a (kind, votes) pattern are personal data, by expectation maximisation.

    ``counts`` has a row per pattern: kind, votes and number of spans.
    """
    hit, alarm = [0.8] * LABELERS, [0.3] * LABELERS
    prior = {kind: 0.7 for kind, _, _ in counts}
    chance: dict = {}
    for _ in range(rounds):
        for kind, votes, _n in counts:
            yes, no = prior[kind], 1 - prior[kind]
            for i, vote in enumerate(votes):
                yes *= hit[i] if vote else 1 - hit[i]
                no *= alarm[i] if vote else 1 - alarm[i]
            chance[kind, votes] = yes / (yes + no)
        true = sum(n * chance[k, v] for k, v, n in counts)
        false = sum(n * (1 - chance[k, v]) for k, v, n in counts)
        for i in range(LABELERS):
            hit[i] = (sum(n * chance[k, v] for k, v, n in counts if v[i]) + 8) / (true + 10)
            alarm[i] = (sum(n * (1 - chance[k, v]) for k, v, n in counts if v[i]) + 3) / (false + 10)
        for kind in prior:
            own = [(n, chance[k, v]) for k, v, n in counts if k == kind]
            prior[kind] = (sum(n * p for n, p in own) + 7) / (sum(n for n, _ in own) + 10)
    return chance


def trained_weights(counts: list[tuple[int, tuple[int, ...], int]], chance: dict, steps: int = 400) -> list[float]:
    """Logistic regression of the estimated probabilities on kind and votes."""
    weights = [0.0] * (len(KINDS) + LABELERS)
    total = sum(n for _, _, n in counts) or 1
    for _ in range(steps):
        slope = [w * 0.001 for w in weights]
        for kind, votes, n in counts:
            on = [kind, *(len(KINDS) + i for i, v in enumerate(votes) if v)]
            error = 1 / (1 + math.exp(-sum(weights[i] for i in on))) - chance[kind, votes]
            for i in on:
                slope[i] += error * n / total
        weights = [w - 2.0 * s for w, s in zip(weights, slope, strict=True)]
    return weights


def _classifier(found: DataFrame) -> list[float]:
    """Weights of the span classifier, fitted on counts of vote patterns over all spans.

    There are at most 7 kinds times 16 votes, so what reaches the driver is bounded.
    """

    def judged(parts):
        return F.transform(F.concat("base", "more"), lambda s: F.struct(s["kind"].alias("kind"), _votes(parts, s).alias("votes")))

    rows = (
        found.where((F.size("base") > 0) | (F.size("more") > 0))
        .select(F.inline(let(blocks(clean(F.col("text"))), judged)))
        .groupBy("kind", "votes")
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    )
    counts = sorted((r.kind, tuple(r.votes), r.n) for r in rows)
    return trained_weights(counts, estimated_reliabilities(counts))


def found_spans(docs: DataFrame) -> DataFrame:
    """Add ``base`` and ``spans``: arrays of (start, kind, end, hit), sorted."""
    found = with_spans(docs)
    weights = _classifier(found)

    def accepted(parts, span):
        kinds = F.array(*[F.lit(w) for w in weights[: len(KINDS)]])
        votes = F.array(*[F.lit(w) for w in weights[len(KINDS) :]])
        weighed = F.zip_with(_votes(parts, span), votes, lambda v, w: v * w)
        sum_ = F.aggregate(weighed, F.get(kinds, span["kind"]), lambda a, b: a + b)
        return 1 / (1 + F.exp(-sum_)) >= MIN_PROBABILITY

    spans = F.when(F.size("more") == 0, F.col("base")).otherwise(
        let(blocks(clean(F.col("text"))), lambda parts: F.sort_array(F.concat("base", F.filter("more", lambda s: accepted(parts, s)))))
    )
    return found.withColumn("spans", spans).drop("more")


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per row: spans of each base kind, a checksum of the base spans, and all spans as text."""
    found = found_spans(docs.select("doc_id", "text"))

    def number_of(kind):
        return F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(kind))).cast("long")

    numbers = [number_of(kind).alias(f"n_{kind}") for kind in BASE]
    return found.select("doc_id", *numbers, F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def masked(docs: DataFrame) -> DataFrame:
    """The documents with every span replaced by its kind in brackets, as in ``[email]``."""
    names = F.array(*[F.lit(f"[{k}]") for k in KINDS])
    text = F.col("text")

    def joined(both):
        """What lies between the spans, and their kinds; a span that begins inside others adds nothing."""
        parts, reach = both["parts"], both["reach"]

        def shown(s, i):
            at = F.get(reach, i)
            return F.when(s["start"] >= at, F.concat(piece(parts, at, s["start"] - at), F.get(names, s["kind"]))).otherwise("")

        end = F.array_max(F.transform("spans", lambda s: s["end"]))
        return F.concat(F.array_join(F.transform("spans", shown), ""), piece(parts, end, F.length(text) - end))

    reach = running(F.transform("spans", lambda s: s["end"]), F.lit(0), F.greatest)
    hidden = let(F.struct(blocks(text).alias("parts"), reach.alias("reach")), joined)
    held = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_doc"), "text")
    out = found_spans(held).withColumn("text", F.when(F.size("spans") > 0, hidden).otherwise(text))
    return with_new_text(out, docs)
