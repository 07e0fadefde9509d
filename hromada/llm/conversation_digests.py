"""Check formatted conversations by reading them back."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

from hromada.llm.reply_trees import best_threads, format_threads, read_conversation, thread_replies, unescape
from hromada.session import stored


def read_back(formatted: DataFrame) -> DataFrame:
    """Per conversation what its formatted text says: ``conv_id``, ``n_turns``,
    ``turns_sha256`` (role, line feed, text, line feed of each turn), ``loss_chars`` and
    ``loss_sha256`` (the text under the loss, without escapes) and ``formatted_chars``."""

    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for conv, text, starts, ends in zip(*[frame[c] for c in ("tree_id", "formatted", "loss_starts", "loss_ends")]):
                turns = read_conversation(text)
                said = "".join(f"{role}\n{body}\n" for role, body in turns)
                learnt = "".join(unescape(text[a:b]) for a, b in zip(starts, ends))
                rows.append((conv, len(turns), hashlib.sha256(said.encode()).hexdigest(), len(learnt),
                             hashlib.sha256(learnt.encode()).hexdigest(), len(text)))
            yield pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256",
                                              "formatted_chars"])

    conv = formatted.schema["tree_id"].dataType.simpleString()
    return formatted.mapInPandas(digest, f"conv_id {conv}, n_turns long, turns_sha256 string, loss_chars long, "
                                         "loss_sha256 string, formatted_chars long")


def format_chat_logs(turns: DataFrame) -> DataFrame:
    """Format chat logs, store the result and return what it reads back as."""
    return read_back(stored(format_threads(best_threads(thread_replies(turns))), "formatted-conversations"))
