"""SQL expressions on words, where words are runs of anything but ASCII white space."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"\x20\x09-\x0D"


def clean(text: Column) -> Column:
    """The text, or an empty one for null."""
    return F.coalesce(text.cast("string"), F.lit(""))


def word_count(text: Column) -> Column:
    """Number of words (bigint); 0 for null."""
    return F.regexp_count(clean(text), F.lit(f"[^{SPACE}]+")).cast("long")


def word_pieces(text: Column) -> Column:
    """The text cut after every word: each word with the white space before it.

    White space after the last word makes a piece of its own, so joined pieces are the text.
    """
    return F.split(clean(text), f"(?<=[^{SPACE}])(?=[{SPACE}])")


def let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text as an array; empty for null."""
    bare = F.btrim(clean(text), F.lit(" \t\n\x0b\x0c\r"))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, f"[{SPACE}]+"))


def running(values: Column, start: Column, combine, step: int = 64) -> Column:
    """For each element ``combine`` over all before it, from ``start`` on.

    Blocks of ``step`` elements are combined first, so long arrays take little more than linear time."""

    def over(part, first=start):
        return F.aggregate(part, first, lambda x, y: combine(x, y))

    def from_blocks(v, ahead):
        return F.transform(v, lambda _, i: over(F.slice(v, i - i % step + 1, i % step), F.get(ahead, (i / step).cast("int"))))

    def of(v):
        last = F.greatest(F.floor((F.size(v) - 1) / step).cast("int"), F.lit(0))
        blocks = F.transform(F.sequence(F.lit(0), last), lambda b: over(F.slice(v, b * step + 1, step)))
        return let(let(blocks, lambda all_: F.transform(all_, lambda _, b: over(F.slice(all_, 1, b)))), lambda ahead: from_blocks(v, ahead))

    return let(values, of)


BLOCK = 1000


def blocks(text: Column) -> Column:
    """The text in pieces of ``BLOCK`` characters, for :func:`piece`."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))


def piece(parts: Column, start: Column, length: Column) -> Column:
    """``length`` characters from ``start`` (from 0) of a text in blocks, without reading what lies before."""
    first = F.floor(start / BLOCK).cast("int")
    near = F.slice(parts, first + 1, F.floor((start + length) / BLOCK).cast("int") - first + 1)
    return F.substring(F.array_join(near, ""), start % BLOCK + 1, length)


def with_new_text(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, held in ``_doc``, with ``text`` from ``rows`` and its length."""
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        changed = ~F.col("text").eqNullSafe(F.col("_doc.text"))
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        new["n_chars"] = F.when(changed, length).otherwise(F.col("_doc.n_chars"))
    return rows.select(*[new.get(c, F.col(f"_doc.`{c}`")).alias(c) for c in docs.columns])
