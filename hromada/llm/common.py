"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows per Arrow batch handed to Python. Texts can be long, so batches are kept
# far below Spark's default of 10,000 rows.
BATCH_ROWS = 1000


def small_batches(spark: SparkSession) -> None:
    """Bound the memory of Python workers by the number of texts in a batch."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def fresh_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def text_ids(df: DataFrame, name: str = "doc_id") -> DataFrame:
    """``df`` with the ids as text. pandas would turn numbers beside a NULL into floating
    point, which can't tell large ids apart; cast them back afterwards."""
    return df.withColumn(name, F.col(name).cast("string"))


def id_remainder(doc_id: str | Column, n: int) -> Column:
    """crc32 of the id written as text, modulo ``n``: a stable way to hold rows out."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id) % n


def sorted_groups(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Split batches that arrive sorted by ``keys`` into one frame per key."""
    held: list[pd.DataFrame] = []
    held_key = None
    for frame in frames:
        for key, part in frame.groupby(keys, sort=False):
            if held and key != held_key:
                yield pd.concat(held, ignore_index=True)
                held = []
            held_key = key
            held.append(part)
    if held:
        yield pd.concat(held, ignore_index=True)
