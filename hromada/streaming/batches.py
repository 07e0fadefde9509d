"""State of incremental and streaming jobs: plain Parquet tables with a folder per batch.

A batch writes only to its own folders, so a batch that is repeated after a stop replaces
what it wrote and nothing is counted twice. Which rows are current is decided when
the tables are read or rebuilt, from all batches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch_id"
PROGRESS = T.StructType([T.StructField("feed", T.StringType()), T.StructField("last_load", T.LongType())])


def write_batch(rows: DataFrame, table: str, batch: int, partition_by: tuple[str, ...] = ()) -> None:
    """Store ``rows`` as the whole content of one batch of the table at ``table``."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partition_by).parquet(
        f"{table}/{BATCH}={batch}")


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``; no rows if nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_batches(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """All batches of a table, with their ``batch_id``."""
    return read_stored(spark, table, T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())]))


class Progress:
    """The batches a job has finished, and the last load of each feed in them.

    Load times are in microseconds since 1970 (UTC). Each finished batch is one small
    file, written when everything else of the batch is stored.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        done = read_batches(spark, path, PROGRESS).groupBy("feed").agg(
            F.max("last_load").alias("last_load"), F.max(BATCH).alias(BATCH)).collect()  # one row per feed
        self.last_loads = {r.feed: r.last_load for r in done}
        self.next_batch = max((r[BATCH] for r in done), default=-1) + 1

    def finish(self, last_loads: dict[str, int]) -> None:
        rows = self.spark.createDataFrame(list(last_loads.items()), PROGRESS).coalesce(1)
        write_batch(rows, self.path, self.next_batch)
        self.last_loads |= last_loads
        self.next_batch += 1

    def pending(self, rows: DataFrame, feed: Column, unit: str) -> DataFrame | None:
        """The rows of the first calendar ``unit`` with unfinished loads; None without any.

        Every feed goes on from its own last load, so one that arrives late is read in full.
        """
        done = [(feed == name) & (F.unix_micros("loaded_at") <= last) for name, last in self.last_loads.items()]
        left = rows.where(~reduce(Column.__or__, done, F.lit(False)))
        first = left.agg(F.min(F.unix_micros("loaded_at"))).first()[0]
        if first is None:
            return None
        start = F.date_trunc(unit, F.timestamp_micros(F.lit(first)))
        return left.where(F.date_trunc(unit, "loaded_at") == start)


def last_loads(batch: DataFrame, feed: Column) -> dict[str, int]:
    """The last load time per feed in a batch."""
    return dict(map(tuple, batch.groupBy(feed.alias("feed")).agg(F.max(F.unix_micros("loaded_at"))).collect()))
