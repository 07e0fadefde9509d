"""Stable positions for ordered report rows without a single-task global sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hromada.session import stored


def number_rows(df: DataFrame, order: list[Column | str], name: str = "position",
                within: tuple[str, ...] = (), ties: bool = False) -> DataFrame:
    """Number rows from 1 in this order, per group of the columns ``within``.

    With ``ties`` rows that are equal in ``order`` share a number, as ranks do. Rows
    are range-partitioned by the order and stored, then numbered inside each
    partition; counts per partition give the numbers to add. Equal rows always
    lie in one partition, and only the counts, a few rows per partition, are
    ever in one task.
    """
    part, count, before = "_part", "_count", "_before"
    ranged = stored(df.repartitionByRange(*within, *order).withColumn(part, F.spark_partition_id()), "ordered-rows")
    earlier = Window.partitionBy(*within).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy(part, *within).agg(F.count(F.lit(1)).alias(count)).select(
        F.col(part).alias("_p"), *[F.col(c).alias(f"_w{i}") for i, c in enumerate(within)],
        F.coalesce(F.sum(count).over(earlier), F.lit(0)).alias(before))
    same = F.col(part) == F.col("_p")
    for i, c in enumerate(within):
        same &= F.col(c).eqNullSafe(F.col(f"_w{i}"))
    here = (F.rank() if ties else F.row_number()).over(Window.partitionBy(part, *within).orderBy(*order))
    numbered = ranged.withColumn(name, here).join(offsets, same)
    return numbered.select(*df.columns, (F.col(before) + F.col(name)).cast("long").alias(name))


def page_rows(df: DataFrame, order: list, page: int = 0, size: int = 25,
              name: str = "position") -> DataFrame:
    """One page of ``df`` in a stable order, numbered from ``page * size + 1``.

    ORDER BY with OFFSET and LIMIT plans as a bounded top-k per partition
    (at most ``(page + 1) * size`` rows each), never a full sort of ``df``.
    ``order`` must make the order total, or pages may overlap.
    """
    if page < 0 or size <= 0:
        raise ValueError("page must be >= 0 and size > 0")
    first = page * size
    rows = df.orderBy(*order).offset(first).limit(size)
    # At most ``size`` rows reach this window.
    return rows.withColumn(name, F.lit(first).cast("long") + F.row_number().over(Window.orderBy(*order)).cast("long"))
