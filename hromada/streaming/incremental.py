"""Incremental jobs: merge loads into stored current tables, and refresh the
fiscal indicators from only the loads newer than the last finished run.

Loads (rows sharing one ``loaded_at``) are taken in ascending ``loaded_at`` per feed,
grouped into batches by calendar unit of the load time. A batch counts once its last
load times are noted; a run that stops before repeats it and replaces what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hromada.operators.ingest import current_rows, with_parsed_period
from hromada.operators.partitions import gathered_in_order
from hromada.plans.statements import FISCAL_COLUMNS
from hromada.plans.tables import Tables
from hromada.session import new_work_dir
from hromada.sources.feeds import FEEDS
from hromada.sources.sinks import write_partitioned
from hromada.streaming.batches import BATCH, Progress, last_loads, read_batches, read_stored, write_batch
from hromada.streaming.maintain import StatementMaintainer, raw_ledger, with_period_columns


def merge_revisions(spark: SparkSession, base_dir: str, table: str, state_dir: str | None = None,
                    batch_unit: str = "quarter", max_batches: int | None = None) -> DataFrame:
    """Merge the loads of one feed into its stored current table, batch by batch.

    A batch is stored in ``<state_dir>/loads``, by period and with rows of invalid
    periods apart; then the months it touches are rebuilt in ``<state_dir>/current``
    from everything loaded for them. Returns the stored table; after all loads it
    equals the feed's ingest output, whatever the batching, and merging a load again
    changes nothing.
    """
    feed = FEEDS[table]
    state = (state_dir or new_work_dir(spark, f"merge-{table}")).rstrip("/")
    t = Tables(spark, base_dir)
    raw, name = t.raw(table), F.lit(table)
    progress = Progress(spark, f"{state}/progress")
    done = 0
    while (max_batches is None or done < max_batches) and (batch := progress.pending(raw, name, batch_unit)):
        write_batch(with_parsed_period(batch), f"{state}/loads", progress.next_batch, ("period",))
        loads = read_batches(spark, f"{state}/loads", with_period_columns(feed.schema))
        new = loads.where(F.col(BATCH) == progress.next_batch)
        months = [r.period for r in new.where("period is not null").select("period").distinct().collect()]
        rows = loads.where(F.col("period").isin(months)).withColumn("rep_period", F.col("period")).select(*feed.columns)
        write_partitioned(current_rows(gathered_in_order(rows, "rep_period", "cod_budget"), feed), f"{state}/current", "rep_period")
        progress.finish(last_loads(new, name))
        done += 1
    return read_stored(spark, f"{state}/current", t.valid(table).schema).select(*feed.columns)


def merge_income_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored current income lines after merging every load."""
    return merge_revisions(spark, base_dir, "income_lines", batch_unit="year")


def merge_expense_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored current expense lines after merging every load."""
    return merge_revisions(spark, base_dir, "expense_lines", batch_unit="year")


def incremental_statement_refresh(spark: SparkSession, base_dir: str, state_dir: str | None = None,
                                  batch_unit: str = "year", max_batches: int | None = None) -> DataFrame:
    """Fiscal indicators kept current by processing only loads after the last finished batch.

    Each batch recomputes only the community-months it touches. Income and expense
    loads each go on from their own last load. Stopping after ``max_batches`` and
    calling again with the same ``state_dir`` resumes there.
    """
    t = Tables(spark, base_dir)
    state = (state_dir or new_work_dir(spark, "statement-refresh")).rstrip("/")
    rows = raw_ledger(t.raw("income_lines"), t.raw("expense_lines"))
    progress = Progress(spark, f"{state}/progress")
    keeper = StatementMaintainer(spark, state, t.budget_codes, t.rules, FISCAL_COLUMNS)
    done = 0
    while (max_batches is None or done < max_batches) and (
            batch := progress.pending(rows, F.col("side"), batch_unit)):
        keeper.apply(batch, progress.next_batch)
        progress.finish(last_loads(keeper.loads().where(F.col(BATCH) == progress.next_batch), F.col("side")))
        done += 1
    return keeper.result()
