"""Structured Streaming jobs over landing folders of ledger loads.

Each job reads one or more landing folders (one parquet file per load, as the
portal delivers them) with the feed's declared schema and stores what each micro-batch
adds in a folder of its own, so a batch that is repeated after a stop neither loses nor
double counts rows. Results are put together from these folders; no streaming state grows
with the data. Jobs run with the ``availableNow`` trigger: they process everything that
has landed, in several micro-batches, and stop; scheduled again, they continue where the
checkpoint says.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hromada.functions.periods import parse_period
from hromada.operators.classify import RuleBook
from hromada.operators.partitions import gathered
from hromada.operators.quality import late_rows
from hromada.plans.statements import FISCAL_COLUMNS
from hromada.sources.feeds import EXPENSE, FEEDS, INCOME
from hromada.streaming.batches import read_batches, write_batch
from hromada.streaming.maintain import StatementMaintainer, raw_ledger

LOAD_COUNTS = (T.StructType().add("feed", "string").add("load_date", "date").add("cod_budget", "string")
               .add("n_rows", "long").add("n_invalid", "long"))
MONTH_LOADS = (T.StructType().add("feed", "string").add("cod_budget", "string").add("rep_period", "date")
               .add("loaded_at", "timestamp").add("n", "long"))


def read_landing(spark: SparkSession, path: str, table: str, files_per_trigger: int = 1) -> DataFrame:
    """A feed's landing folder as a stream, typed by the feed's schema."""
    return (
        spark.readStream.schema(FEEDS[table].schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(path)
    )


def _run(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_statement(spark: SparkSession, income_dir: str, expense_dir: str, budget_codes: DataFrame,
                     code_ranges: DataFrame, state_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Fiscal indicators maintained from streamed income and expense loads.

    Re-published lines replace earlier versions, copies count once, late rows
    update their own (older) months and rows with invalid periods are set aside.
    Returns the indicator table after the stream has caught up.
    """
    state = state_dir.rstrip("/")
    keeper = StatementMaintainer(spark, state, budget_codes, RuleBook.from_df(code_ranges), FISCAL_COLUMNS)
    ledger = raw_ledger(
        read_landing(spark, income_dir, INCOME.table, files_per_trigger),
        read_landing(spark, expense_dir, EXPENSE.table, files_per_trigger),
    )
    _run(ledger, keeper.apply, f"{state}/checkpoint")
    return keeper.result()


def _summaries(spark: SparkSession, landing: dict[str, str], state_dir: str, files_per_trigger: int,
               summarise: Callable[[DataFrame], DataFrame], schema: T.StructType) -> DataFrame:
    """What ``summarise`` makes of each micro-batch of all feeds, over all batches."""
    state = state_dir.rstrip("/")
    rows = reduce(DataFrame.unionByName, [
        read_landing(spark, path, table, files_per_trigger).select(
            F.lit(table).alias("feed"), "cod_budget", "rep_period", "loaded_at")
        for table, path in landing.items()
    ])
    _run(rows, lambda batch, number: write_batch(summarise(batch), f"{state}/summaries", number), f"{state}/checkpoint")
    return read_batches(spark, f"{state}/summaries", schema)


def stream_load_monitor(spark: SparkSession, landing: dict[str, str], state_dir: str,
                        files_per_trigger: int = 1) -> DataFrame:
    """Rows, budgets and invalid periods per feed and UTC load date.

    Each batch stores its counts per feed, date and budget. No row is dropped as late.
    """
    def count(batch: DataFrame) -> DataFrame:
        return batch.groupBy("feed", F.to_date("loaded_at").alias("load_date"), "cod_budget").agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(parse_period(F.col("rep_period")).isNull()).alias("n_invalid"))

    counts = _summaries(spark, landing, state_dir, files_per_trigger, count, LOAD_COUNTS)
    per_budget = gathered(counts, "feed", "load_date", "cod_budget").groupBy("feed", "load_date", "cod_budget").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_invalid").alias("n_invalid"))
    return per_budget.groupBy("feed", "load_date").agg(
        F.sum("n_rows").alias("n_rows"), F.count(F.lit(1)).alias("n_budgets"),
        F.sum("n_invalid").alias("n_invalid_period"))


def stream_late_rows(spark: SparkSession, landing: dict[str, str], state_dir: str,
                     files_per_trigger: int = 1) -> DataFrame:
    """Rows loaded after a later month of the same budget.

    Each batch stores its number of rows per budget, period and load time. The result
    depends only on load times, never on the order in which rows arrive.
    """
    def count(batch: DataFrame) -> DataFrame:
        dated = batch.withColumn("rep_period", parse_period(F.col("rep_period"))).where("rep_period is not null")
        return dated.groupBy("feed", "cod_budget", "rep_period", "loaded_at").agg(F.count(F.lit(1)).alias("n"))

    loads = _summaries(spark, landing, state_dir, files_per_trigger, count, MONTH_LOADS)
    return late_rows(gathered(loads, "feed", "cod_budget"))
