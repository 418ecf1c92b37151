"""Judge web addresses by host rules and by a weighted vocabulary.

An address is allowed or blocked by the longest rule that fits it. Where no rule does, an
Aho-Corasick automaton finds all terms of the vocabulary in host and path in one pass. A strict
term weighs enough to reject on its own; soft terms reject when several different ones occur.

A term counts only as a word: a boundary (anything but a letter, or the end) or another counted
term must lie on each side. So "casino" counts in ``free-casino7.example`` and ``freecasino.example``
but not in ``casinova.example``. Query and fragment are not searched, since they carry tracking codes.

Defined results for odd input: an address that is null or has no ``://`` has an empty host and an
empty path and is allowed; repeated rows each get their verdict; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Addresses whose different terms weigh this much together are blocked.
LIMIT = 2
STRICT = (
    "porn porno pornhub xxx hentai milf camgirl camgirls escort escorts fetish nsfw viagra cialis "
    "warez keygen phishing malware clickbait"
)
SOFT = (
    "adult sex sexy erotic nude naked hot girls dating cams x casino poker slots bet bets betting jackpot win "
    "bonus gambling lottery free cheap discount deal pills pharmacy meds replica loan loans payday crypto "
    "ads ad advert banner track tracker click popup spam farm seo backlinks torrent crack cracked hacked download"
)
VOCABULARY = {**dict.fromkeys(SOFT.split(), 1), **dict.fromkeys(STRICT.split(), LIMIT)}
#: Rules are written as host and path; a path is at least "/".
BLOCKED = ("net/", "example.com/de/")
ALLOWED = ("example.net/en/", "org/fr/")
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_url(url: str | None) -> tuple[str, str]:
    """Host, with A-Z in lower case, and path."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    rest = rest[: min(i for i in (rest.find("?"), rest.find("#"), len(rest)) if i >= 0)]
    host, slash, path = rest.partition("/")
    return host.translate(_LOWER), slash + path


class UrlFilter:
    """Rules by host, and an automaton of the vocabulary."""

    def __init__(self, blocked: Sequence[str], allowed: Sequence[str], vocabulary: Mapping[str, int]):
        self._rules: dict[str, list[tuple[str, str, str]]] = {}
        for verdict, rules in (("block", blocked), ("allow", allowed)):
            for rule in rules:
                host, slash, path = rule.partition("/")
                self._rules.setdefault(host, []).append((slash + path, rule, verdict))
        self._terms = ahocorasick.Automaton()
        for term, weight in vocabulary.items():
            self._terms.add_word(term, (len(term), term, weight))
        self._terms.make_automaton()

    def rule(self, host: str, path: str) -> tuple[str | None, str | None]:
        """The longest rule for the host or a domain above it, and its verdict."""
        best: tuple[str | None, str | None] = (None, None)
        while host:
            for start, rule, verdict in self._rules.get(host, ()):
                if path.startswith(start) and (best[0] is None or len(rule) > len(best[0])):
                    best = rule, verdict
            host = host.partition(".")[2]
        return best

    def weight(self, text: str) -> int:
        """Total weight of the different terms that occur as words."""
        text = unquote(text).lower()
        hits = [(end + 1 - size, end + 1, term, weight) for end, (size, term, weight) in self._terms.iter(text)]

        def edge(i: int) -> bool:
            return i in (0, len(text)) or not (text[i - 1].isalpha() and text[i].isalpha())

        # A single letter is a word only by itself.
        hits = [h for h in hits if len(h[2]) > 1 or (edge(h[0]) and edge(h[1]))]
        # Places where a word can begin, from the left, and where one can end, from the right.
        begins, ends = set(), set()
        for start, end, _, _ in hits:
            if edge(start) or start in begins:
                begins.update((start, end))
        for start, end, _, _ in sorted(hits, reverse=True):
            if edge(end) or end in ends:
                ends.update((start, end))
        return sum({term: weight for start, end, term, weight in hits if start in begins and end in ends}.values())

    def judge(self, url: str | None) -> tuple[str, str, str | None, str]:
        """Host, path, the rule that decides (or none) and the verdict."""
        host, path = split_url(url)
        rule, verdict = self.rule(host, path)
        return host, path, rule, verdict or ("block" if self.weight(host + path) >= LIMIT else "allow")


def url_verdicts(
    pages: DataFrame,
    blocked: Sequence[str] = BLOCKED,
    allowed: Sequence[str] = ALLOWED,
    vocabulary: Mapping[str, int] = VOCABULARY,
) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page's ``url``."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judges = UrlFilter(blocked, allowed, vocabulary)
        for batch in batches:
            columns = zip(*map(judges.judge, batch["url"].to_pylist()), strict=True) if batch.num_rows else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], *(pa.array(c, pa.string()) for c in columns)],
                names=["page_id", "host", "path", "rule", "verdict"],
            )

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"))
    return rows.mapInArrow(judge, "page_id long, host string, path string, rule string, verdict string")
