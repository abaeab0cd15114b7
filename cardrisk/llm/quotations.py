"""Rebuilding conversations from messages that quote each other.

In mail and forum archives a reply repeats what it answers behind ">" marks, and
answers to answers nest them. The quotes say which message replies to which, and
for training they are only repetition. Here quoted passages are hashed and joined to
the messages that wrote them first, and the conversation is put together without
the quotes. Everything is a column expression or a join.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.common import stored

_MARKS = r"^((?:[ \t]*>)+)[ \t]?"


def _level(line: Column) -> Column:
    """How many quote marks a line starts with."""
    marks = F.regexp_extract(line, _MARKS, 1)
    return F.length(F.regexp_replace(marks, r"[ \t]", ""))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def passages(text: Column) -> Column:
    """The text as an array of {level, text}: paragraphs with the same quote level, marks removed.

    Level 0 is the author's own text. A passage ends at a blank line or where the level
    changes, so that a reply may quote single paragraphs or answer between them.
    """
    lines = F.transform(
        F.split(F.coalesce(text.cast("string"), F.lit("")), r"\r?\n"),
        lambda s, i: F.struct(i.alias("i"), _level(s).alias("level"), F.regexp_replace(s, _MARKS, "").alias("text")),
    )

    def runs(kept: Column) -> Column:
        def start(p: Column, k: Column) -> Column:
            before = F.get(kept, k - 1)
            return F.when((k == 0) | (before["level"] != p["level"]) | (before["i"] != p["i"] - 1), k)

        def cut(starts: Column) -> Column:
            return F.transform(
                starts,
                lambda a, k: F.struct(
                    F.get(kept, a)["level"].alias("level"),
                    F.array_join(F.slice(kept, a + 1, F.coalesce(F.get(starts, k + 1), F.size(kept)) - a)["text"], "\n").alias("text"),
                ),
            )

        return _with(F.filter(F.transform(kept, start), lambda k: k.isNotNull()), cut)

    return _with(F.filter(lines, lambda p: F.trim(p["text"]) != ""), runs)


def passage_hash(text: Column) -> Column:
    """Equal for passages that differ only in case, white space or the marks of re-wrapped quotes."""
    return F.sha2(F.regexp_replace(F.lower(text), r"[\s>]+", ""), 256)


def link_quotations(
    messages: DataFrame, archive_col: str, order_col: str, text_col: str = "text"
) -> DataFrame:
    """The messages as conversations in reply order, without quotes.

    `archive_col` names the mailbox, list or channel in which quotes are looked up, and
    `order_col` numbers its messages by time. A message replies to the latest of the
    messages that first wrote the passages it quotes at the outermost level; deeper
    levels are looked up only where that one finds nothing. Passages that no earlier
    message wrote link nowhere.

    Returns a row per message: archive, order, `text` without quotes, `reply_to` (null
    for the first of a conversation), `conversation` (the order number of its first
    message), `depth` (replies in between), and `n_quotes` and `n_linked`, how many
    passages were quoted and found. Sorted by archive, conversation and order, a
    message always follows the one that it answers.

    Null and empty texts are messages that quote nothing. Messages without archive or
    order are left out, and of messages that share both, one stays.
    """
    archive, order = F.col(archive_col).alias("archive"), F.col(order_col).alias("position")
    parsed = stored(
        messages.where(archive.isNotNull() & order.isNotNull())
        .groupBy(archive, order)
        .agg(F.min(F.col(text_col).cast("string")).alias("text"))
        .select("archive", "position", passages(F.col("text")).alias("passages")),
        "quoted-messages",
    )
    every = parsed.select("archive", "position", F.explode("passages").alias("p")).select(
        "archive", "position", F.col("p.level").alias("level"), passage_hash(F.col("p.text")).alias("hash")
    )
    written = every.where("level = 0").groupBy("archive", "hash").agg(F.min("position").alias("origin"))
    quoted = every.where("level > 0").join(written, ["archive", "hash"], "left").withColumn(
        "origin", F.when(F.col("origin") < F.col("position"), F.col("origin"))
    )
    replies = quoted.groupBy("archive", "position").agg(
        F.max(F.when(F.col("origin").isNotNull(), F.struct(-F.col("level"), F.col("origin").alias("origin"))))["origin"].alias("reply_to"),
        F.count("*").alias("n_quotes"),
        F.count("origin").alias("n_linked"),
    )
    # Follow replies to the first message; each round doubles the distance covered.
    roots = stored(
        parsed.select("archive", "position")
        .join(replies.select("archive", "position", "reply_to"), ["archive", "position"], "left")
        .select(
            "archive",
            "position",
            "reply_to",
            F.coalesce("reply_to", "position").alias("conversation"),
            F.when(F.col("reply_to").isNull(), 0).otherwise(1).cast("long").alias("depth"),
        ),
        "reply-links",
    )
    while True:
        above = roots.select("archive", F.col("position").alias("conversation"), F.col("conversation").alias("next"), F.col("depth").alias("more"))
        further = roots.join(above, ["archive", "conversation"]).select(
            "archive", "position", "reply_to", F.col("next").alias("conversation"), (F.col("depth") + F.col("more")).alias("depth"), "more"
        )
        further = stored(further, "reply-links")
        roots = further.drop("more")
        if further.where("more > 0").isEmpty():
            break
    own = F.array_join(F.filter("passages", lambda p: p["level"] == 0)["text"], "\n")
    return (
        parsed.select("archive", "position", own.alias("text"))
        .join(roots, ["archive", "position"])
        .join(replies.drop("reply_to"), ["archive", "position"], "left")
        .select(
            F.col("archive").alias(archive_col),
            F.col("position").alias(order_col),
            "text",
            "reply_to",
            "conversation",
            "depth",
            F.coalesce("n_quotes", F.lit(0)).alias("n_quotes"),
            F.coalesce("n_linked", F.lit(0)).alias("n_linked"),
        )
    )
