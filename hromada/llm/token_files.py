"""Count the tokens of each document in flat token files without an index.

Such a file is nothing but token ids, with an end id after each document. Files
are read in blocks in parallel; a vectorised search gives the end ids of a
block, and a prefix scan over the blocks of a file tells each block where the
document that it begins in has started and how many documents came before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hromada.llm.common import small_batches
from hromada.session import stored

BLOCK_TOKENS = 4_000_000


def find_ends(files: DataFrame, end_id: int, dtype: str, block_tokens: int) -> DataFrame:
    """The blocks of all files that hold an end id: ``path``, ``block`` and ``ends``, the
    positions of its end ids, counted in tokens from the start of the file."""
    width = np.dtype(dtype).itemsize

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        for frame in frames:
            for path, block, length in zip(frame["path"], frame["block"], frame["length"]):
                if length % width:
                    raise ValueError(f"{path} has {length} bytes, which is no whole number of {dtype} ids")
                system, name = fs.FileSystem.from_uri(path)
                with system.open_input_file(name) as stream:
                    stream.seek(block * block_tokens * width)
                    ids = np.frombuffer(stream.read(block_tokens * width), dtype)
                ends = np.flatnonzero(ids == end_id) + block * block_tokens
                if len(ends):
                    yield pd.DataFrame({"path": [path], "block": [block], "ends": [ends]})

    last = F.floor((F.col("length") - 1) / (width * block_tokens))
    blocks = files.where("length > 0").select("path", "length", F.explode(F.sequence(F.lit(0), last)).alias("block"))
    return blocks.repartition("path", "block").mapInPandas(search, "path string, block long, ends array<long>")


def document_tokens(files: DataFrame, end_id: int, dtype: str = "<u2", block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per document of the token files in ``files`` (``path``, ``length`` in bytes).

    ``path``, ``document`` (its number in the file, from 0), ``start`` (its first token),
    ``n_tokens`` (without the end id) and ``complete``: FALSE for tokens after the last end id.
    Neighbouring end ids are documents without tokens; empty files have no documents. A
    listing comes from ``spark.read.format("binaryFile").load(folder)``.
    """
    small_batches(files.sparkSession)
    files = files.select("path", "length").distinct()
    found = stored(find_ends(files, end_id, dtype, block_tokens), "token-ends")
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = found.select("path", "block", F.array_max("ends").alias("last"), F.size("ends").alias("n")).select(
        "path", "block", F.coalesce(F.max("last").over(before), F.lit(-1)).alias("previous"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents"))
    previous = F.concat(F.array("previous"), F.slice("ends", 1, F.size("ends") - 1))
    whole = found.join(carried, ["path", "block"]).select(
        "path", "documents", F.posexplode(F.arrays_zip(previous.alias("previous"), F.col("ends").alias("end")))).select(
        "path", (F.col("documents") + F.col("pos")).alias("document"), (F.col("col.previous") + 1).alias("start"),
        (F.col("col.end") - F.col("col.previous") - 1).alias("n_tokens"), F.lit(True).alias("complete"))
    closed = found.groupBy("path").agg(F.max(F.array_max("ends") + 1).alias("start"), F.sum(F.size("ends")).alias("document"))
    size = (F.col("length") / np.dtype(dtype).itemsize).cast("long")
    start = F.coalesce("start", F.lit(0))
    rest = files.join(closed, "path", "left").where(size > start).select(
        "path", F.coalesce("document", F.lit(0)).alias("document"), start.alias("start"), (size - start).alias("n_tokens"),
        F.lit(False).alias("complete"))
    return whole.unionByName(rest)
