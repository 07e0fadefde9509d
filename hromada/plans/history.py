"""Reports on what changed: versions of lines, restated indicators, budget codes."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hromada.functions.periods import parse_period
from hromada.operators import history
from hromada.operators import ingest as ing
from hromada.operators.cities import attach_city
from hromada.operators.statement import fiscal_from_lines, fiscal_from_parts
from hromada.plans.statements import FISCAL_COLUMNS
from hromada.plans.tables import Tables
from hromada.session import new_work_dir
from hromada.sources.feeds import EXPENSE, FEEDS, INCOME


def _dated(rows: DataFrame) -> DataFrame:
    return rows.withColumn("rep_period", parse_period(F.col("rep_period"))).where("rep_period is not null")


def ledger_line_history(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every version of each income and expense line with the time it was valid.

    Rows with an invalid period go to ``<out_dir>/quarantine/<feed>``, with the reason.
    """
    t = Tables(spark, base_dir)
    out = out_dir or new_work_dir(spark, "line-history")
    parts = []
    for feed in (INCOME, EXPENSE):
        raw = t.raw(feed.table)
        ing.quarantine(raw).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            f"{out}/quarantine/{feed.table}")
        parts.append(raw.select(
            F.lit(feed.table).alias("feed"), "cod_budget", "rep_period", "fund_typ", F.col(feed.code).alias("code"),
            "zat_amt", "plans_amt", "fakt_amt", "loaded_at"))
    return history.line_versions(_dated(parts[0].unionByName(parts[1])))


def indicator_restatements(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far later loads moved revenues and surplus from the figures first published."""
    t = Tables(spark, base_dir)
    rows = reduce(DataFrame.unionByName, [
        t.raw(feed.table).where("fund_typ = 'T'").select(
            F.lit(feed.side).alias("side"), "cod_budget", "rep_period", F.col(feed.code).alias("code"),
            "fakt_amt", "loaded_at")
        for feed in (INCOME, EXPENSE)])
    lines = history.first_and_latest(_dated(rows))
    return history.restatements(fiscal_from_lines(lines, t.budget_codes, t.rules, ("first", "latest")))


def city_code_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which budget codes each community reported under in every month, over all feeds."""
    t = Tables(spark, base_dir)
    rows = reduce(DataFrame.unionByName, [t.raw(name).select("cod_budget", "rep_period") for name in FEEDS])
    reported = attach_city(_dated(rows).distinct(), t.budget_codes, how="inner")
    return history.code_history(reported.where("city is not null"))


# The first day of every quarter from 2021 to the start of 2025.
QUARTERS = tuple(date(2021 + i // 4, 1 + 3 * (i % 4), 1) for i in range(17))


def statement_as_of(spark: SparkSession, base_dir: str, dates: tuple[date, ...] = QUARTERS) -> DataFrame:
    """The indicator table as it was known at the start (UTC) of each date, from the loads before it.

    Lookups are used as they are now. A community-month has a row for every date after
    its first load. Dates may come in any order and repeatedly.
    """
    t = Tables(spark, base_dir)
    days = sorted(set(dates))
    rows = reduce(DataFrame.unionByName, [
        t.raw(feed.table).where("fund_typ = 'T'").select(
            F.lit(feed.side).alias("side"), "cod_budget", "rep_period", F.col(feed.code).alias("code"),
            "fakt_amt", "loaded_at")
        for feed in (INCOME, EXPENSE)])
    changes = history.known_parts(_dated(rows), days, t.rules.label_for_side(F.col("side"), F.col("code"), 1))
    sums = history.sums_at_dates(attach_city(changes, t.budget_codes, how="inner"), days)
    return fiscal_from_parts(sums, t.rules).select(F.col("fund_typ").cast("date").alias("as_of"), *FISCAL_COLUMNS)
