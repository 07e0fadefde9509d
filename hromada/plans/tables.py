"""Access to a folder of feed and lookup tables, with the derived inputs the
reports share (current lines, rule book, fiscal table)."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hromada.functions.periods import parse_period
from hromada.operators import ingest as ing
from hromada.operators.cities import attach_city
from hromada.operators.classify import RuleBook
from hromada.operators.statement import fiscal_from_lines
from hromada.session import apply_job_conf
from hromada.sources.feeds import FEEDS, read_feed, read_lookup

# The feed that holds each side of the ledger.
SIDES = {"INC": "income_lines", "EXP": "expense_lines"}


class Tables:
    """Tables of one folder (``<base_dir>/<name>.parquet``).

    ``current_dir``, when given, holds current tables stored by the ingest
    jobs (``<current_dir>/<feed>/current``, partitioned by year). Reports then
    read those instead of deduplicating the raw feeds again, and a year filter
    prunes whole partitions.
    """

    def __init__(self, spark: SparkSession, base_dir: str, current_dir: str | None = None):
        apply_job_conf(spark)
        self.spark = spark
        self.base_dir = base_dir
        self.current_dir = current_dir

    def stored_current(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.current_dir.rstrip('/')}/{table}/current")

    def raw(self, table: str) -> DataFrame:
        return read_feed(self.spark, self.base_dir, FEEDS[table])

    def valid(self, table: str) -> DataFrame:
        return ing.valid_rows(self.raw(table), FEEDS[table])

    def current(self, table: str) -> DataFrame:
        if self.current_dir:
            return self.stored_current(table).select(*FEEDS[table].columns)
        return ing.ingest(self.raw(table), FEEDS[table])

    def current_unnamed(self, table: str) -> DataFrame:
        """Current rows without the code-name column (cheaper to compute)."""
        if self.current_dir:
            feed = FEEDS[table]
            return self.stored_current(table).select(*[c for c in feed.columns if c != feed.name])
        return ing.current_without_name(self.raw(table), FEEDS[table])

    @property
    def budget_codes(self) -> DataFrame:
        return read_lookup(self.spark, self.base_dir, "budget_codes")

    @property
    def code_ranges(self) -> DataFrame:
        return read_lookup(self.spark, self.base_dir, "code_ranges")

    @property
    def column_dictionary(self) -> DataFrame:
        return read_lookup(self.spark, self.base_dir, "column_dictionary")

    @cached_property
    def rules(self) -> RuleBook:
        return RuleBook.from_df(self.code_ranges)

    def side_lines(self, side: str, years: tuple[int, ...] | None = None,
                   months_together: bool = False) -> DataFrame:
        """Current lines of one side (``INC`` or ``EXP``), as in :meth:`lines`."""
        feed = FEEDS[SIDES[side]]
        if self.current_dir:
            cur = self.stored_current(SIDES[side])
            if years is not None:
                cur = cur.where(F.col("year").isin(*years))
            cur = cur.withColumnRenamed(feed.code, "code")
        else:
            cur = ing.current_amounts(self.raw(SIDES[side]), feed, months_together)
            if years is not None:
                cur = cur.where(F.year("rep_period").isin(*years))
        return cur.select(F.lit(side).alias("side"), "cod_budget", "rep_period", "fund_typ",
                          "code", "fakt_amt", "zat_amt")

    def lines(self, years: tuple[int, ...] | None = None) -> DataFrame:
        """Current income and expense lines in one ledger shape: side,
        cod_budget, rep_period, fund_typ, code, fakt_amt, zat_amt.

        ``years`` keeps only those years. The period is part of the line key,
        so Spark applies the filter before the dedup shuffle.
        """
        return self.side_lines("INC", years).unionByName(self.side_lines("EXP", years))

    def reported_months(self, fund: str = "T") -> DataFrame:
        """The community-months that have a statement: ``city`` and ``rep_period``, once each.

        A month counts as soon as one line of either side was loaded, so only code,
        period and fund are read and no version has to be chosen.
        """
        def side(table: str) -> DataFrame:
            rows = self.stored_current(table) if self.current_dir else self.raw(table)
            rows = rows.where(F.col("fund_typ") == fund).select("cod_budget", "rep_period").distinct()
            if self.current_dir:
                return rows
            return rows.select("cod_budget", parse_period(F.col("rep_period")).alias("rep_period")).where(
                "rep_period is not null")
        budgets = side("income_lines").unionByName(side("expense_lines"))
        return attach_city(budgets, self.budget_codes, how="inner").select("city", "rep_period").distinct()

    def fiscal(self, funds: tuple[str, ...] = ("T",), years: tuple[int, ...] | None = None) -> DataFrame:
        """Statement and indicators per city, month and fund (optionally some years only)."""
        return fiscal_from_lines(self.lines(years), self.budget_codes, self.rules, funds)
