"""Dividing tables into partitions of a bounded number of rows.

Spark merges shuffled partitions by their compressed size. Ledger rows compress so well
that a task would then sort millions of them in memory. A number of partitions that
follows from the number of rows keeps the memory of a task the same at any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = 500_000


def partition_count(spark: SparkSession, rows: int, rows_per_task: int | None = None) -> int:
    """Partitions for ``rows`` rows: one for each core at least."""
    return max(spark.sparkContext.defaultParallelism, -(-rows // (rows_per_task or ROWS_PER_TASK)))


def gathered(df: DataFrame, *keys: str, rows: int | None = None) -> DataFrame:
    """``df`` with equal ``keys`` in one partition.

    ``rows`` is an upper limit of its size where that is cheaper to count, such as the
    rows of the Parquet table behind it.
    """
    return df.repartition(partition_count(df.sparkSession, df.count() if rows is None else rows), *keys)


def gathered_in_order(df: DataFrame, *keys: str, rows: int | None = None) -> DataFrame:
    """As :func:`gathered`, with neighbouring keys together: a table stored by the first
    key gets few files, and needs no further shuffle for them."""
    return df.repartitionByRange(partition_count(df.sparkSession, df.count() if rows is None else rows), *keys)
