"""Reply trees of chat messages: every root-to-leaf path found, ranked, and written as one training text.

A turn is written as `<turn role>text</turn>` and a newline. Inside texts and
roles, `&`, `<` and `>` become `&amp;`, `&lt;` and `&gt;`, so nothing that a user
writes can be taken for a mark, and reading back restores every text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import materialize
from ..sources.tables import read_table

_MARKS = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))


def escaped(text: Column) -> Column:
    """A text without the characters that marks are made of; null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    for plain, mark in _MARKS:
        text = F.replace(text, F.lit(plain), F.lit(mark))
    return text


def unescaped(text: Column) -> Column:
    """The text that was escaped."""
    for plain, mark in reversed(_MARKS):
        text = F.replace(text, F.lit(mark), F.lit(plain))
    return text


def reply_paths(messages: DataFrame) -> DataFrame:
    """Each leaf of the reply trees with the messages above it: one row (leaf, message, above) per step.

    `messages` needs message_id and parent_id. `above` is 0 for the leaf itself
    and counts up to the root, a message whose parent is null or not there. Joins
    of the reply table with itself double the reach each time, so a tree of depth
    d takes log2(d) turns. Messages that lead into a circle have no root and
    belong to no path.
    """
    ids = messages.select("message_id").distinct()
    jumps = materialize(
        messages.select("message_id", "parent_id")
        .join(ids.withColumnRenamed("message_id", "parent_id"), "parent_id", "left_semi")
        .distinct(),
        "jumps",
    )
    leaves = ids.join(jumps.select(F.col("parent_id").alias("message_id")), "message_id", "left_anti")
    paths = materialize(leaves.select(F.col("message_id").alias("leaf"), "message_id", F.lit(0).cast("long").alias("above")), "paths")
    reach, most = 1, jumps.count()
    while reach <= 2 * most and not jumps.isEmpty():
        further = paths.join(jumps, "message_id").select("leaf", F.col("parent_id").alias("message_id"), (F.col("above") + reach).alias("above"))
        paths = materialize(paths.unionByName(further), "paths")
        onward = jumps.select(F.col("message_id").alias("parent_id"), F.col("parent_id").alias("next"))
        jumps = materialize(jumps.join(onward, "parent_id").select("message_id", F.col("next").alias("parent_id")), "jumps")
        reach *= 2
    if jumps.isEmpty():
        return paths
    return paths.join(jumps.select(F.col("message_id").alias("leaf")), "leaf", "left_anti")


def format_trees(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Write the best branches of every reply tree as texts with a loss mask.

    `messages` needs conv_id, message_id (unique), parent_id, role, text and
    score. A conversation's branches are ranked by their mean score, longer ones
    first among equals and then by their leaf; the first `branches` are written.
    Returns conv_id, leaf, rank, n_turns, formatted, and loss: the start and end
    of each assistant text within `formatted`, in characters. A null text or role
    is empty, a null score counts as 0, and repeated rows must be removed before.
    A branch is one text, so all its turns meet in one task.
    """
    texts = messages.select("conv_id", "message_id", "role", F.coalesce("score", F.lit(0)).cast("double").alias("score"), "text")
    steps = reply_paths(messages).join(texts, "message_id")
    rank = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.desc("mean"), F.desc("n_turns"), "leaf"))
    chosen = (
        steps.groupBy("conv_id", "leaf")
        .agg(F.avg("score").alias("mean"), F.count(F.lit(1)).alias("n_turns"))
        .withColumn("rank", rank)
        .where(F.col("rank") <= branches)
    )
    head = F.concat(F.lit("<turn "), escaped(F.col("role")), F.lit(">"))
    turn = F.struct((-F.col("above")).alias("at"), head.alias("head"), escaped(F.col("text")).alias("body"), F.coalesce(F.col("role") == "assistant", F.lit(False)).alias("loss"))
    whole = steps.select("leaf", turn.alias("turn")).groupBy("leaf").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    spans = (
        "aggregate(turns, struct(0L as at, cast(array() as array<struct<start:bigint,end:bigint>>) as loss), (a, t) -> struct("
        "a.at + length(t.head) + length(t.body) + 8 as at, if(t.loss, concat(a.loss, array(struct("
        "a.at + length(t.head) as start, a.at + length(t.head) + length(t.body) as end))), a.loss) as loss), a -> a.loss)"
    )
    formatted = F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit("</turn>\n"))), "")
    return chosen.join(whole, "leaf").select("conv_id", "leaf", "rank", "n_turns", formatted.alias("formatted"), F.expr(spans).alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as structs of role and text."""
    turns = F.slice(F.split(formatted, "</turn>\n"), 1, F.size(F.split(formatted, "</turn>\n")) - 1)
    return F.transform(
        turns,
        lambda t: F.struct(
            unescaped(F.substring_index(F.substring(t, 7, 1 << 30), ">", 1)).alias("role"),
            unescaped(F.substring_index(t, ">", -1)).alias("text"),
        ),
    )


def as_replies(turns: DataFrame) -> DataFrame:
    """A table of conversations by turn as reply trees: each turn answers the one before it.

    Turns of the same number follow each other by role and text; a repeated row is a turn of its own.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = turns.select("conv_id", "role", "text", F.row_number().over(order).alias("n"))
    return numbered.select(
        "conv_id", F.struct("conv_id", "n").alias("message_id"), F.when(F.col("n") > 1, F.struct("conv_id", (F.col("n") - 1).alias("n"))).alias("parent_id"),
        "role", "text", F.lit(0.0).alias("score"),
    )


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format every conversation and sum up what can be read back from the result: its turns and the text under the loss mask."""
    written = format_trees(as_replies(turns))
    said = F.transform("loss", lambda s: F.substring("formatted", (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))
    read = written.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), unescaped(F.array_join(said, "")).alias("said"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("said").cast("long").alias("loss_chars"),
        F.sha2("said", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
