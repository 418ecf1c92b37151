"""Pack tokenised documents into sequences by power-of-two decomposition.

A document of n tokens is cut into pieces whose lengths are powers of two: as many of the full
sequence length as fit, then one for each bit of the rest. Every piece is a sequence of its own,
so no sequence crosses documents and none needs padding. Training batches draw sequences of one
length: `by_length` brings these together, and `write_packed` stores each length in a folder of its own.

Defined results for odd input: a null or empty text gives only the end token; repeated rows are
packed like any others. Columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import os
import re
import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrow_groups import text_chunks

SEQUENCE = 2048
END_ID = 1
VOCABULARY = "word_bpe_49k.json"
CACHED_WORDS = 500_000
#: Texts of these characters only: lower-casing them word by word is what the tokenizer does.
_PLAIN = re.compile(r"[^\t-\r\x20-~À-ÖØ-öø-ÿ]|<\|")
_SPACE = re.compile(r"[ \t-\r]+")
_PART = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")


class WordTokenizer(dict):
    """Ids of words as little-endian 32-bit integers, each word encoded once.

    White space always separates tokens in this vocabulary, so a text's ids are its words' ids.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._whole = Tokenizer.from_file(path)
        self._model = self._whole.model
        # The byte-level alphabet: printable bytes stand for themselves, others follow from 256.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        self._letters = {b: b for b in shown} | {b: 256 + i for i, b in enumerate(hidden)}

    def __missing__(self, word: str) -> bytes:
        if _PLAIN.search(word):
            ids = self._whole.encode(word, add_special_tokens=False).ids
        else:
            ids = []
            for part in _PART.findall(word.lower()):
                letters = part if part.isascii() else part.encode().decode("latin-1").translate(self._letters)
                ids += [t.id for t in self._model.tokenize(letters)]
        if len(self) >= CACHED_WORDS:
            self.clear()
        found = self[word] = np.array(ids, dtype="<u4").tobytes()
        return found

    def encode(self, text: str) -> bytes:
        if _PLAIN.search(text):
            words = [w for w in _SPACE.split(unicodedata.normalize("NFC", text)) if w]
        else:
            words = text.lower().split()
        return b"".join(map(self.__getitem__, words))


_LOADED: dict[str, WordTokenizer] = {}


def _tokenizer(path: str) -> WordTokenizer:
    if path not in _LOADED:
        _LOADED[path] = WordTokenizer(path)
    return _LOADED[path]


def binary_pieces(n: int, longest: int = SEQUENCE) -> list[int]:
    """Lengths of the pieces of n tokens, longest first."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def packed(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """One row per sequence: ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``tokens``, ``sequence_id``.

    ``vocabulary`` is the tokenizer's file; by default ``word_bpe_49k.json`` in the folder that
    the environment variable TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)

    def cut(batches):
        tokenizer = _tokenizer(path)
        end = np.array([END_ID], dtype="<u4").tobytes()
        for part in text_chunks(batches):
            rows = []
            for doc, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist(), strict=True):
                ids = tokenizer.encode(text or "") + end
                at, total = 0, len(ids) // 4
                for n in binary_pieces(total):
                    rows.append((doc, at, n, total, ids[4 * at : 4 * (at + n)]))
                    at += n
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "length", "doc_tokens", "tokens"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    pieces = rows.mapInArrow(cut, "doc_id long, start long, length long, doc_tokens long, tokens binary")
    return pieces.withColumn("sequence_id", F.monotonically_increasing_id())


def checksum(tokens: Column) -> Column:
    """CRC-32 of a sequence's ids as little-endian unsigned 32-bit integers."""
    return F.crc32(tokens).cast("long")


def packing_report(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its ids."""
    return packed(docs, vocabulary).select(
        "doc_id",
        "start",
        "length",
        checksum(F.col("tokens")).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        F.lit(0).cast("long").alias("offset"),
    )


#: Buckets of each length, so that no task takes all sequences of one.
LENGTH_BUCKETS = 64


def by_length(sequences: DataFrame) -> DataFrame:
    """Bring sequences of equal length together, so that a training batch reads neighbours.

    Each length is dealt into many buckets; a task holds whole buckets, one length after the other."""
    bucket = F.pmod(F.xxhash64("doc_id", "start", "sequence_id"), F.lit(LENGTH_BUCKETS))
    return sequences.repartition("length", bucket).sortWithinPartitions("length")


def write_packed(sequences: DataFrame, path: str) -> None:
    """Store sequences as Parquet, one folder per length."""
    sequences.write.partitionBy("length").parquet(path)
