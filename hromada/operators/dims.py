"""Joins against dimension tables whose size is checked before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension of at most this many rows is broadcast to every executor; a
# larger one is joined by shuffle (and adaptive execution may still pick a
# broadcast at run time from the real size).
BROADCAST_MAX_ROWS = 200_000


def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(dim)`` when it has at most ``max_rows`` rows, else ``dim``.

    The check reads at most ``max_rows + 1`` rows of the (small) dimension.
    """
    n = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim
