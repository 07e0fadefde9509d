"""Typed ingest of raw feeds: period validation, quarantine and current rows.

A feed row belongs to a *line*: (cod_budget, period, fund_typ, code), with a
NULL code counting as one value. The portal re-publishes whole budget-months,
so a line can have several versions; the current one is the version with the
latest ``loaded_at``. Exact copies count once and any remaining tie goes to the
largest ``fakt_amt`` (NULL last), then to the other columns, so the pick is
deterministic.

The dedup is a window partitioned by the full line key. Rows are shuffled once for it,
with a budget's month in one partition, so sums per budget and month can follow without
another shuffle. The number of partitions grows with the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hromada.functions.periods import parse_period, period_problem
from hromada.operators.partitions import gathered
from hromada.sources.feeds import Feed

BUDGET_MONTH = ("cod_budget", "rep_period")


def with_parsed_period(raw: DataFrame) -> DataFrame:
    """Add ``period`` (date or NULL) and ``period_problem`` (reason or NULL)."""
    return raw.withColumns({
        "period": parse_period(F.col("rep_period")),
        "period_problem": period_problem(F.col("rep_period")),
    })


def quarantine(raw: DataFrame) -> DataFrame:
    """Rows whose period is invalid: the raw row, unchanged, plus a reason."""
    return (
        with_parsed_period(raw)
        .where(F.col("period").isNull())
        .drop("period")
        .withColumnRenamed("period_problem", "reason")
    )


def valid_rows(raw: DataFrame, feed: Feed) -> DataFrame:
    """Rows with a valid period, ``rep_period`` replaced by its date."""
    parsed = raw.select(*[
        parse_period(F.col("rep_period")).alias("rep_period") if c == "rep_period" else F.col(c)
        for c in feed.columns
    ])
    return parsed.where(F.col("rep_period").isNotNull())


def version_order(feed: Feed) -> list:
    """Newest version first; then the largest executed amount (NULL last); then
    the other amounts in feed order, the percentage and the name.

    Amounts come before the name so that the order restricted to
    (loaded_at, fakt_amt, zat_amt) is a prefix of this one: a narrow dedup
    over those columns picks the same amounts as the full one.
    """
    amounts = [a for a in feed.amounts if a != "fakt_amt"]
    return [
        F.col("loaded_at").desc_nulls_last(),
        F.col("fakt_amt").desc_nulls_last(),
        *[F.col(a).desc_nulls_last() for a in amounts],
        F.col("done_corr_year_pct").desc_nulls_last(),
        F.col(feed.name).desc_nulls_last(),
    ]


def current_rows(valid: DataFrame, feed: Feed) -> DataFrame:
    """One row per line: its current version, columns unchanged.

    Keeps the partitions of ``valid`` if each line is in one of them.
    """
    w = Window.partitionBy(*feed.line_key).orderBy(*version_order(feed))
    return (
        valid.withColumn("_version", F.row_number().over(w))
        .where(F.col("_version") == 1)
        .drop("_version")
    )


def ingest(raw: DataFrame, feed: Feed) -> DataFrame:
    """Raw feed to its current table: valid periods, latest version per line."""
    return current_rows(gathered(valid_rows(raw, feed), *BUDGET_MONTH, rows=raw.count()), feed)


def current_without_name(raw: DataFrame, feed: Feed) -> DataFrame:
    """Current rows of a feed without the (long) name column.

    The name is the last key of :func:`version_order`, so ordering by the
    remaining keys picks a row with the same values in every other column.
    Reports that never show the name avoid reading and shuffling it.
    """
    cols = [c for c in feed.columns if c != feed.name]
    valid = raw.select(*[
        parse_period(F.col("rep_period")).alias("rep_period") if c == "rep_period" else F.col(c)
        for c in cols
    ]).where(F.col("rep_period").isNotNull())
    w = Window.partitionBy(*feed.line_key).orderBy(*version_order(feed)[:-1])
    return (
        gathered(valid, *BUDGET_MONTH, rows=raw.count()).withColumn("_version", F.row_number().over(w))
        .where(F.col("_version") == 1)
        .drop("_version")
    )


def current_amounts(raw: DataFrame, feed: Feed, months_together: bool = False) -> DataFrame:
    """Current version of each line, narrowed to what statements need.

    Columns: cod_budget, rep_period (date), fund_typ, code, fakt_amt, zat_amt,
    loaded_at. Only these columns are read and shuffled, and the pick orders by
    (loaded_at, fakt_amt, zat_amt), a prefix of :func:`version_order`, so the
    amounts equal those of the full current row. With ``months_together`` all months of
    a line are shuffled to one partition, so a window over them needs no second shuffle.
    """
    narrow = raw.select(
        "cod_budget",
        parse_period(F.col("rep_period")).alias("rep_period"),
        "fund_typ",
        F.col(feed.code).alias("code"),
        "fakt_amt", "zat_amt", "loaded_at",
    ).where(F.col("rep_period").isNotNull())
    keys = ("cod_budget", "fund_typ", "code") if months_together else BUDGET_MONTH
    w = Window.partitionBy("cod_budget", "rep_period", "fund_typ", "code").orderBy(
        F.col("loaded_at").desc_nulls_last(),
        F.col("fakt_amt").desc_nulls_last(),
        F.col("zat_amt").desc_nulls_last(),
    )
    return (
        gathered(narrow, *keys, rows=raw.count()).withColumn("_version", F.row_number().over(w))
        .where(F.col("_version") == 1)
        .drop("_version")
    )
