"""Format reply trees as chat training text.

Messages form trees: each may reply to another one. Self-joins enumerate all paths from a root
to a leaf, doubling the distance covered each time, so a thread of n messages takes log2(n)
joins. Branches are ranked by the mean score of their messages, and the best of each
conversation becomes one text, with a mask of the characters a model is trained on.

In the text, control strings mark turns, and control strings inside a message are escaped by a
backslash after their first character. `read_turns` restores roles and messages exactly.

Defined results for odd input: null roles and texts count as empty; a message whose parent is
absent starts a tree; messages that repeat each other all count; a null score counts as 0, and
ties go to the leaf that comes first; replies that run in a circle raise an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import shared_dir

TURN, BODY, END = "<|turn|>", "<|text|>", "<|end|>"
#: Besides our own marks, those of other common chat templates are escaped.
_MARK = r"\||/?s>|/?INST\]|/?SYS>"
TRAINED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """Put one more backslash into every control string."""
    return F.regexp_replace(text, rf"([<\[])(\\*)({_MARK})", r"$1$2\\$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)\\({_MARK})", "$1$2$3")


def threads(turns: DataFrame) -> DataFrame:
    """Turns of plain conversations as messages that each reply to the one before.

    Takes ``conv_id``, ``turn``, ``role``, ``text``. Rows go by ``turn`` (null last), and rows
    of one turn by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy(*[F.col(c).asc_nulls_last() for c in ("turn", "role", "text")])
    at = F.row_number().over(order)
    return turns.select("conv_id", "turn", "role", "text", at.cast("long").alias("message_id")).select(
        "conv_id",
        "message_id",
        F.when(F.col("message_id") > 1, F.col("message_id") - 1).alias("parent_id"),
        "role",
        "text",
        F.lit(0.0).alias("score"),
    )


def reply_paths(messages: DataFrame) -> DataFrame:
    """All root-to-leaf paths: ``conv_id``, ``leaf_id``, ``message_id`` and ``back``, its distance
    from the leaf."""
    shared_dir(messages.sparkSession)
    nodes = messages.select("conv_id", "message_id", "parent_id").checkpoint()
    here = nodes.select(F.col("conv_id").alias("c"), F.col("message_id").alias("m"))
    same = F.col("conv_id").eqNullSafe(F.col("c"))
    up = nodes.join(here, same & (F.col("parent_id") == F.col("m")), "left_semi").select(
        F.col("conv_id").alias("c"), F.col("message_id").alias("m"), F.col("parent_id").alias("above")
    )
    parents = nodes.select(F.col("conv_id").alias("c"), F.col("parent_id").alias("m"))
    paths = nodes.join(parents, same & (F.col("message_id") == F.col("m")), "left_anti").select(
        "conv_id", F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).cast("long").alias("back")
    )
    longest = nodes.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    if longest and nodes.select("conv_id").distinct().count() > paths.select("conv_id").distinct().count():
        raise ValueError("some conversation has no last message: its replies run in a circle")
    reach = 1
    while reach < longest:
        up = up.checkpoint()
        further = paths.join(up, same & (F.col("message_id") == F.col("m"))).select(
            "conv_id", "leaf_id", F.col("above").alias("message_id"), (F.col("back") + reach).alias("back")
        )
        paths = paths.unionByName(further).checkpoint()
        step = up.select(F.col("c").alias("c2"), F.col("m").alias("m2"), F.col("above").alias("higher"))
        up = up.join(step, F.col("c").eqNullSafe(F.col("c2")) & (F.col("above") == F.col("m2"))).select(
            "c", "m", F.col("higher").alias("above")
        )
        reach *= 2
    if not paths.where(F.col("back") >= longest).isEmpty():
        raise ValueError("some messages reply to each other in a circle")
    return paths


def formatted_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The best ``branches`` paths of each conversation, each as one text.

    Takes ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text``, ``score``; returns
    ``conv_id``, ``leaf_id``, ``formatted`` and ``loss_mask``, an array of (start, length) in
    characters of ``formatted``.
    """
    said = messages.select(
        F.col("conv_id").alias("c"),
        F.col("message_id").alias("m"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
    on = F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("message_id") == F.col("m"))
    paths = reply_paths(messages)
    rank = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.desc("mean_score"), "leaf_id"))
    best = (
        paths.join(said.select("c", "m", "score"), on)
        .groupBy("conv_id", "leaf_id")
        .agg(F.avg("score").alias("mean_score"))
        .withColumn("rank", rank)
        .where(F.col("rank") <= branches)
        .select(F.col("conv_id").alias("c"), F.col("leaf_id").alias("m"))
    )
    chosen = paths.join(best, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("leaf_id") == F.col("m")), "left_semi")
    head = F.concat(F.lit(TURN), escaped(F.col("role")), F.lit(BODY))
    turns = chosen.join(said, on).select("conv_id", "leaf_id", "back", "role", head.alias("head"), escaped(F.col("text")).alias("body"))
    before = Window.partitionBy("conv_id", "leaf_id").orderBy(F.desc("back")).rowsBetween(Window.unboundedPreceding, -1)
    length = F.length("head") + F.length("body") + len(END)
    start = F.coalesce(F.sum(length).over(before), F.lit(0)) + F.length("head")
    span = F.struct(start.cast("long").alias("start"), F.length("body").cast("long").alias("length"))
    return (
        turns.select(
            "conv_id",
            "leaf_id",
            F.struct((-F.col("back")).alias("at"), F.concat("head", "body", F.lit(END)).alias("turn")).alias("turn"),
            F.when(F.col("role") == TRAINED_ROLE, span).alias("span"),
        )
        .groupBy("conv_id", "leaf_id")
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"), F.sort_array(F.collect_list("span")).alias("loss_mask"))
        .select("conv_id", "leaf_id", F.array_join("turns.turn", "").alias("formatted"), "loss_mask")
    )


def read_turns(formatted: Column) -> Column:
    """The (role, text) of every turn in a formatted text."""
    turns = F.filter(F.split(formatted, r"<\|end\|>"), lambda t: t != "")

    def parts(turn):
        cut = F.split(turn, r"<\|text\|>")
        return F.struct(
            unescaped(F.substring(cut[0], len(TURN) + 1, 1 << 30)).alias("role"), unescaped(cut[1]).alias("text")
        )

    return F.transform(turns, parts)


def masked_text(formatted: Column, loss_mask: Column) -> Column:
    """All text under the loss mask, unescaped, in order."""
    return F.array_join(
        F.transform(
            loss_mask, lambda s: unescaped(F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))
        ),
        "",
    )


def conversation_digests(messages: DataFrame) -> DataFrame:
    """Checksums of what each formatted conversation says, read back from its text."""
    read = formatted_conversations(messages).select(
        "conv_id",
        F.length("formatted").cast("long").alias("formatted_chars"),
        read_turns(F.col("formatted")).alias("turns"),
        masked_text(F.col("formatted"), F.col("loss_mask")).alias("loss"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
