"""Jobs that store tables: typed ingest of each feed, published indicators,
the dictionary schema and the code lineage.

Output folders are arguments; when none is given a fresh folder is taken
under the session's checkpoint root (``spark.checkpoint.dir``), which on a
cluster is shared storage every executor can reach.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hromada.operators import ingest as ing
from hromada.operators.cities import lineage_groups
from hromada.operators.partitions import gathered_in_order
from hromada.plans.tables import Tables
from hromada.session import new_work_dir
from hromada.sources import dictionary as dic
from hromada.sources.feeds import FEEDS
from hromada.sources.sinks import write_json, write_partitioned


def ingest_feed(spark: SparkSession, base_dir: str, table: str, out_dir: str | None = None) -> DataFrame:
    """Type and validate one raw feed, quarantine bad periods, store current rows.

    Writes ``<out_dir>/quarantine`` (raw rows plus a reason) and
    ``<out_dir>/current`` (one row per line, partitioned by year) and returns
    the current rows read back from storage.
    """
    feed = FEEDS[table]
    out = out_dir or new_work_dir(spark, f"ingest-{table}")
    raw = Tables(spark, base_dir).raw(table)
    ing.quarantine(raw).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
        f"{out}/quarantine")
    valid = gathered_in_order(ing.valid_rows(raw, feed), "rep_period", "cod_budget", rows=raw.count())
    current = ing.current_rows(valid, feed).withColumn("year", F.year("rep_period"))
    write_partitioned(current, f"{out}/current")
    return spark.read.parquet(f"{out}/current").select(*feed.columns)


def ingest_income_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current income lines, stored partitioned by year."""
    return ingest_feed(spark, base_dir, "income_lines")


def ingest_expense_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current expense lines, stored partitioned by year."""
    return ingest_feed(spark, base_dir, "expense_lines")


def ingest_financing_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current financing lines, stored partitioned by year."""
    return ingest_feed(spark, base_dir, "financing_lines")


def ingest_credit_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current credit lines, stored partitioned by year."""
    return ingest_feed(spark, base_dir, "credit_lines")


def publish_indicators(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the fiscal indicators partitioned by year, plus a JSON copy.

    Returns the rows read back from the stored table.
    """
    from hromada.plans.statements import fiscal_indicators

    out = out_dir or new_work_dir(spark, "publish-indicators")
    rows = fiscal_indicators(spark, base_dir).withColumn("year", F.year("rep_period").cast("int"))
    write_partitioned(rows.hint("rebalance", F.col("year")), f"{out}/indicators")
    stored = spark.read.parquet(f"{out}/indicators")
    write_json(stored, f"{out}/indicators_json")
    return stored.select(*rows.columns)


def dictionary_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """The column dictionary as typed schema rows, one per dataset column."""
    return dic.dictionary_schema(dic.read_dictionary(spark, base_dir))


def code_lineage_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Old, new and extra codes of one budget grouped into one lineage."""
    return lineage_groups(Tables(spark, base_dir).budget_codes)
