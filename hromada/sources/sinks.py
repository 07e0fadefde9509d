"""Sinks: year-partitioned tables and JSON copies for web readers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_partitioned(df: DataFrame, path: str, partition_by: str = "year") -> None:
    """Write ``df`` partitioned by ``partition_by``.

    Re-running replaces exactly the partitions present in ``df`` (dynamic
    partition overwrite) and leaves the others, so the job is idempotent.
    Each task writes a file per partition it has rows of, so rows should lie together
    by ``partition_by``.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_by)
        .parquet(path)
    )


def write_json(df: DataFrame, path: str) -> None:
    """A JSON-lines copy of ``df`` (one file per task), replacing any previous copy."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").json(path)
