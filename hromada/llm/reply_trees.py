"""Turn trees of replies into conversations for chat training.

Replies form trees: several answers can follow one message. Every way from a
first message to a last one is a possible conversation. Joins of the reply table
with itself, each doubling the distance covered, give every message its number
of predecessors and the scores on the way, so long threads need few rounds.
The best ways of each tree are written out with a chat template.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hromada.llm.common import small_batches
from hromada.session import stored

# Marks of the template. All of them begin with "<|"; inside texts a backslash is
# put between the two characters, and one more where there are some already.
TURN, BODY, END = "<|turn|>", "<|text|>", "<|end|>"
MARK_LIKE = re.compile(r"<(\\*)\|")
ESCAPED = re.compile(r"<\\(\\*)\|")
WRITTEN_TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)


def escape(text: str) -> str:
    return MARK_LIKE.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"<\1|", text)


@dataclass
class Formatted:
    """A conversation as one text, and the parts of it that count for the loss."""

    text: str
    loss_starts: list[int]
    loss_ends: list[int]


def write_conversation(turns: list[tuple[str | None, str | None]], learnt: str = "assistant") -> Formatted:
    """Write (role, text) turns with the template; texts of ``learnt`` get the loss."""
    parts, at, starts, ends = [], 0, [], []
    for role, text in turns:
        head, body = f"{TURN}{escape(role or '')}{BODY}", escape(text or "")
        if role == learnt:
            starts.append(at + len(head))
            ends.append(at + len(head) + len(body))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return Formatted("".join(parts), starts, ends)


def read_conversation(text: str) -> list[tuple[str, str]]:
    """The turns of a text made by ``write_conversation``."""
    return [(unescape(role), unescape(body)) for role, body in WRITTEN_TURN.findall(text)]


def thread_replies(turns: DataFrame) -> DataFrame:
    """Chat logs (``conv_id``, ``turn``, ``role``, ``text``) as reply trees without branches.

    Each row answers the one before it by ``turn``; equal turns follow by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return turns.select(
        F.col("conv_id").alias("tree_id"), F.row_number().over(order).cast("long").alias("message_id"), "role", "text",
    ).withColumn("parent_id", F.when(F.col("message_id") > 1, F.col("message_id") - 1)).withColumn("score", F.lit(0.0))


def _climb(messages: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Per message its ``depth`` and the ``total`` score from the first message down
    to it; and for each power of two the table from a message to the one that many
    steps up. Messages in a circle of replies are left out."""
    parents = messages.select("tree_id", F.col("message_id").alias("parent_id")).withColumn("there", F.lit(True))
    hops = messages.join(parents, ["tree_id", "parent_id"], "left").select(
        "tree_id", "message_id", F.when(F.col("there"), F.col("parent_id")).alias("up"),
        F.lit(1).cast("long").alias("depth"), F.coalesce("score", F.lit(0.0)).cast("double").alias("total"))
    hops, steps, done, open_before = stored(hops, "reply-hops"), [], [], -1
    while (open_now := hops.where("up is not null").count()) and open_now != open_before:
        steps.append(hops.where("up is not null").select("tree_id", "message_id", "up"))
        # Only trees that are deeper than the steps so far take part in further rounds.
        deeper = steps[-1].select("tree_id").distinct()
        done.append(hops.join(deeper, "tree_id", "left_anti"))
        hops = hops.join(deeper, "tree_id", "left_semi")
        above = hops.select("tree_id", F.col("message_id").alias("up"), F.col("up").alias("next"),
                            F.col("depth").alias("more"), F.col("total").alias("extra"))
        hops = stored(hops.join(above, ["tree_id", "up"], "left").select(
            "tree_id", "message_id", F.col("next").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            (F.col("total") + F.coalesce("extra", F.lit(0.0))).alias("total")), "reply-hops")
        open_before = open_now
    return reduce(DataFrame.unionByName, done, hops.where("up is null")), steps


def best_threads(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The ``branches`` best ways from a first to a last message of every tree.

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and
    ``score``. Ways rank by their mean score; of equal ones the longer, then the
    one with the smaller last message comes first. Returns a row per message of
    each way: ``tree_id``, ``branch`` (from 1), ``place`` (from 0), ``role``, ``text``. A
    message whose parent is missing starts a way; replies in a circle have none;
    of rows with one id the first by role and text counts.
    """
    messages = stored(messages.where("tree_id is not null and message_id is not null").groupBy(
        "tree_id", "message_id").agg(F.min(F.struct("role", "text", "parent_id", "score")).alias("m")).select(
        "tree_id", "message_id", "m.*"), "replies")
    reached, steps = _climb(messages)
    answered = messages.select("tree_id", F.col("parent_id").alias("message_id"))
    last = reached.join(answered, ["tree_id", "message_id"], "left_anti")
    rank = Window.partitionBy("tree_id").orderBy((F.col("total") / F.col("depth")).desc(), F.col("depth").desc(), "message_id")
    way = last.withColumn("branch", F.row_number().over(rank)).where(F.col("branch") <= branches).select(
        "tree_id", "branch", "message_id", (F.col("depth") - 1).alias("place"))
    way = stored(way, "reply-ways")
    for k, step in reversed(list(enumerate(steps))):  # the longest first, so that most rows come last
        further = way.join(step, ["tree_id", "message_id"]).select(
            "tree_id", "branch", F.col("up").alias("message_id"), (F.col("place") - 2**k).alias("place"))
        way = stored(way.unionByName(further), "reply-ways")
    return way.join(messages, ["tree_id", "message_id"]).select("tree_id", "branch", "place", "role", "text")


def format_threads(threads: DataFrame) -> DataFrame:
    """One row per way: ``tree_id``, ``branch``, ``formatted`` and the character ranges
    ``loss_starts`` and ``loss_ends`` (exclusive) that count for the loss."""
    small_batches(threads.sparkSession)

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            done = [write_conversation([(t["role"], t["text"]) for t in turns]) for turns in frame["turns"]]
            yield pd.DataFrame({"tree_id": frame["tree_id"], "branch": frame["branch"], "formatted": [d.text for d in done],
                                "loss_starts": [d.loss_starts for d in done], "loss_ends": [d.loss_ends for d in done]})

    turns = threads.groupBy("tree_id", "branch").agg(
        F.array_sort(F.collect_list(F.struct("place", "role", "text"))).alias("turns"))
    tree = threads.schema["tree_id"].dataType.simpleString()
    return turns.mapInPandas(
        write, f"tree_id {tree}, branch int, formatted string, loss_starts array<int>, loss_ends array<int>")
