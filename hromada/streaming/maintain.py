"""Keeping the fiscal indicators current as ledger loads arrive.

``StatementMaintainer.apply`` takes one batch of raw income and expense rows (any mix of
loads, in any order), stores it by period, and computes the indicators of exactly the
community-months it touches from all rows stored for them. Rows with an invalid
period are stored apart, with the reason. The newest result of a community-month counts.
A batch that is applied again replaces itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hromada.operators.classify import RuleBook
from hromada.operators.dims import bounded_broadcast
from hromada.operators.ingest import with_parsed_period
from hromada.operators.partitions import gathered
from hromada.operators.statement import fiscal_from_lines
from hromada.session import stored
from hromada.sources.feeds import EXPENSE, INCOME, MONEY
from hromada.streaming.batches import BATCH, read_batches, write_batch

RAW_SCHEMA = T.StructType([
    T.StructField("side", T.StringType()),
    T.StructField("rep_period", T.StringType()),
    T.StructField("fund_typ", T.StringType()),
    T.StructField("cod_budget", T.StringType()),
    T.StructField("code", T.IntegerType()),
    T.StructField("fakt_amt", MONEY),
    T.StructField("zat_amt", MONEY),
    T.StructField("loaded_at", T.TimestampType()),
])
LINE_KEY = ["side", "cod_budget", "period", "fund_typ", "code"]


def raw_ledger(income_raw: DataFrame, expense_raw: DataFrame) -> DataFrame:
    """Raw income and expense rows in one shape (period still text)."""
    def shape(df: DataFrame, side: str, code: str) -> DataFrame:
        return df.select(
            F.lit(side).alias("side"), "rep_period", "fund_typ", "cod_budget",
            F.col(code).alias("code"), "fakt_amt", "zat_amt", "loaded_at",
        )
    return shape(income_raw, "INC", INCOME.code).unionByName(shape(expense_raw, "EXP", EXPENSE.code))


def with_period_columns(schema: T.StructType) -> T.StructType:
    """``schema`` of raw rows as they are stored: with why a period is invalid, and by period."""
    return T.StructType([*schema.fields, T.StructField("period_problem", T.StringType()),
                         T.StructField("period", T.DateType())])


def quarantined(loads: DataFrame) -> DataFrame:
    """The stored rows with an invalid period, unchanged, with the ``reason``."""
    return loads.where("period is null").drop("period").withColumnRenamed("period_problem", "reason")


class StatementMaintainer:
    """Loaded rows and the indicators that follow from them, under one state folder."""

    def __init__(self, spark: SparkSession, state_dir: str, budget_codes: DataFrame, book: RuleBook,
                 columns: list[str]):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.codes = budget_codes.select("cod_budget", "city")
        self.book = book
        self.schema = T.StructType([
            T.StructField("city", T.StringType()), T.StructField("rep_period", T.DateType()),
            *[T.StructField(c, T.DoubleType()) for c in columns[2:]]])

    def loads(self) -> DataFrame:
        """All rows applied so far, by ``period`` (NULL where it is invalid)."""
        return read_batches(self.spark, f"{self.state_dir}/loads", with_period_columns(RAW_SCHEMA))

    def apply(self, batch: DataFrame, number: int) -> None:
        write_batch(with_parsed_period(batch), f"{self.state_dir}/loads", number, ("period",))
        loads = self.loads()
        new = loads.where((F.col(BATCH) == number) & F.col("period").isNotNull()).select("cod_budget", "period").distinct()
        cities = new.join(bounded_broadcast(self.codes), "cod_budget").select("city", "period").distinct()
        # Every code of these communities, so that months reported under several add up.
        touched = stored(cities.join(bounded_broadcast(self.codes), "city").select("cod_budget", "period"), "touched-months")
        periods = [r.period for r in touched.select("period").distinct().collect()]  # reporting months
        newest = Window.partitionBy(*LINE_KEY).orderBy(
            F.desc("loaded_at"), F.desc_nulls_last("fakt_amt"), F.desc_nulls_last("zat_amt"))
        months = loads.where(F.col("period").isin(periods))
        lines = (
            gathered(months.where("fund_typ = 'T'").join(
                bounded_broadcast(touched), ["cod_budget", "period"], "left_semi"),
                "cod_budget", "period", rows=months.count())
            .withColumn("version", F.row_number().over(newest)).where("version = 1")
            .drop("rep_period").withColumnRenamed("period", "rep_period")
        )
        fresh = fiscal_from_lines(lines, self.codes, self.book).select(*self.schema.fieldNames())
        write_batch(fresh, f"{self.state_dir}/indicators", number)

    def result(self) -> DataFrame:
        """The newest indicators of every community-month."""
        values = self.schema.fieldNames()[2:]
        rows = read_batches(self.spark, f"{self.state_dir}/indicators", self.schema)
        newest = rows.groupBy("city", "rep_period").agg(F.max_by(F.struct(*values), BATCH).alias("newest"))
        return newest.select("city", "rep_period", *[f"newest.{c}" for c in values])
