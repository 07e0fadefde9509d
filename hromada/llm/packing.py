"""Pack documents into training sequences of a fixed number of tokens.

Documents longer than a sequence are cut into full pieces and one shorter piece;
everything else stays whole. Best-two-fit packing: a sequence is filled
greedily with the largest piece that fits; then its smallest piece is replaced
by two unpacked pieces where these fill the gap it leaves more tightly.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hromada.llm.common import small_batches, text_ids
from hromada.llm.tokens import Encoder, tokenizer_folder
from hromada.session import stored

SEQUENCE_TOKENS = 2048
END = 0
# Pieces that are packed together in one task. More pieces waste less space, but
# beyond some tens of thousands the difference is below one sequence in a thousand.
GROUP_PIECES = 50_000


def cut_documents(docs: DataFrame, capacity: int, folder: str, with_ids: bool) -> DataFrame:
    """The pieces of each document: ``doc_id`` as text, ``piece``, ``start``, ``length``,
    ``ids_crc32`` and, if asked for, the token ``ids``. An end id closes each document;
    where a document is cut, its first piece is the short one."""

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(folder)
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                ids = np.append(encoder.encode(text), np.uint32(END)).astype("<u4")
                ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                start = 0
                for piece, end in enumerate(ends):
                    part = ids[start:end]
                    rows.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes()),
                                 *([part.astype(np.int32)] if with_ids else [])))
                    start = end
            yield pd.DataFrame(rows, columns=names)

    schema = "doc_id string, piece int, start long, length long, ids_crc32 long"
    schema += ", ids array<int>" if with_ids else ""
    names = [c.split()[0] for c in schema.split(", ")]
    return text_ids(docs.select("doc_id", "text")).mapInPandas(cut, schema)


class _Stock:
    """Unpacked pieces by length, with the lengths in stock as bits of one number,
    so the largest length up to a bound is found in one step."""

    def __init__(self, lengths: np.ndarray, capacity: int):
        self.by_length: list[list[int]] = [[] for _ in range(capacity + 1)]
        for i in np.argsort(lengths, kind="stable")[::-1]:
            self.by_length[lengths[i]].append(int(i))
        self.bits = sum(1 << n for n, items in enumerate(self.by_length) if items)

    def largest(self, bound: int) -> int:
        """The largest length in stock that is at most ``bound``, or 0."""
        return max((self.bits & ((2 << bound) - 1)).bit_length() - 1, 0) if bound > 0 else 0

    def take(self, length: int) -> int:
        items = self.by_length[length]
        item = items.pop()
        if not items:
            self.bits ^= 1 << length
        return item

    def put(self, length: int, item: int) -> None:
        self.by_length[length].append(item)
        self.bits |= 1 << length

    def best_pair(self, gap: int, above: int) -> tuple[int, int] | None:
        """Two lengths with the largest sum of at most ``gap`` that exceeds ``above``."""
        best = None
        first = self.largest(gap - 1)
        while first and 2 * first > above:
            second = self.largest(min(first, gap - first))
            if second == first and len(self.by_length[first]) < 2:
                second = self.largest(first - 1)
            if second and first + second > above:
                best, above = (first, second), first + second
                if above == gap:
                    break
            first = self.largest(first - 1)
        return best


def best_two_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Pack pieces of these ``lengths`` into bins; each bin lists its pieces."""
    stock = _Stock(lengths, capacity)
    bins = []
    while stock.bits:
        items, gap = [], capacity
        while length := stock.largest(gap):
            items.append((length, stock.take(length)))
            gap -= length
        if gap and len(items) > 1:
            small, item = items[-1]  # pieces were added from the largest down
            pair = stock.best_pair(gap + small, small)
            if pair:
                items[-1:] = [(n, stock.take(n)) for n in pair]
                stock.put(small, item)
        bins.append([i for _, i in items])
    return bins


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there.

    ``pieces`` has to be a stored table with a ``length`` from 1 to ``capacity``. Pieces
    are dealt round robin into groups of bounded size, so neither a repeated id
    nor a common length makes a group larger, and each group is one task.
    """
    groups = max(1, -(-pieces.count() // GROUP_PIECES))
    columns = pieces.columns

    def fill(frame: pd.DataFrame) -> pd.DataFrame:
        lengths = frame["length"].to_numpy()
        bins = best_two_fit(lengths, capacity)
        order = np.fromiter((i for items in bins for i in items), int, len(frame))
        number = np.repeat(np.arange(len(bins)), [len(b) for b in bins])
        packed = frame.iloc[order]
        ends = packed["length"].cumsum().to_numpy()
        sizes = packed["length"].to_numpy()
        first = np.searchsorted(number, number)
        sequence = number * groups + packed["packing_group"].to_numpy()
        return packed[columns].assign(sequence_id=sequence, offset=ends - sizes - (ends - sizes)[first])

    dealt = pieces.withColumn("packing_group", F.monotonically_increasing_id() % groups)
    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    return dealt.groupBy("packing_group").applyInPandas(fill, schema)


def _with_id_type(packed: DataFrame, docs: DataFrame) -> DataFrame:
    return packed.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def pack_documents(docs: DataFrame, capacity: int = SEQUENCE_TOKENS, folder: str | None = None) -> DataFrame:
    """Cut and pack all documents; one row per piece, without the token ids.

    Reads ``doc_id`` and ``text``. A NULL or empty text is a document of just the end
    id. Repeated rows are packed as often as they occur; an empty table gives an
    empty result. ``folder`` holds the vocabulary (default: TOKENIZER_DIR).
    """
    small_batches(docs.sparkSession)
    pieces = cut_documents(docs, capacity, folder or tokenizer_folder(), with_ids=False)
    return _with_id_type(pack(stored(pieces, "packing-pieces"), capacity), docs)


def pack_sequences(docs: DataFrame, capacity: int = SEQUENCE_TOKENS, folder: str | None = None) -> DataFrame:
    """The packed training data: like ``pack_documents``, with the token ``ids`` of each
    piece. Pieces of one ``sequence_id``, in order of ``offset``, are one sequence."""
    small_batches(docs.sparkSession)
    pieces = cut_documents(docs, capacity, folder or tokenizer_folder(), with_ids=True)
    # Numbered as they are written, so that later reads see the same numbers.
    numbered = stored(pieces.withColumn("row", F.monotonically_increasing_id()), "packing-pieces")
    placed = pack(stored(numbered.select("row", "length"), "packing-lengths"), capacity)
    return _with_id_type(numbered.join(placed.drop("length"), "row").drop("row"), docs)


def packed_documents(spark, folder: str) -> DataFrame:
    """All documents of a table folder, packed."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))
