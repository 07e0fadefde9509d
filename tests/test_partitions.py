"""The rows that one task holds don't grow with the tables."""

import pytest
from pyspark.sql import functions as F

from hromada.operators import ingest as ing
from hromada.operators import partitions, peer_groups
from hromada.plans import exports, storage
from hromada.plans.tables import Tables
from hromada.sources import exports as ex
from hromada.sources.feeds import FEEDS
from hromada.streaming import incremental


@pytest.fixture()
def small_tasks(monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 500)


@pytest.mark.parametrize("current", [ing.ingest, ing.current_without_name, ing.current_amounts])
def test_current_rows_are_picked_in_more_tasks_from_more_rows(spark, sf0001, small_tasks, current):
    raw = Tables(spark, sf0001).raw("expense_lines")
    assert current(raw, FEEDS["expense_lines"]).rdd.getNumPartitions() >= raw.count() / 500 > 5


@pytest.mark.parametrize("store", [storage.ingest_feed, incremental.merge_revisions])
def test_stored_rows_are_written_by_tasks_of_bounded_size(spark, sf0001, small_tasks, store):
    """A file is what one task wrote of one year or month. Ranges are drawn from a sample, so they vary a little."""
    rows = store(spark, sf0001, "expense_lines")
    largest = rows.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
    assert largest < 1000 < rows.count() / 2


def test_csv_records_are_parsed_once_and_by_many_tasks(spark, sf0001, monkeypatch):
    monkeypatch.setattr(ex, "FILES_PER_TASK", 1)
    table = spark.read.parquet(f"{sf0001}/income_exports.parquet").coalesce(1)
    many = table.withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(9)))).drop("n")
    schema = FEEDS["income_lines"].schema
    typed = ex.typed_records(ex.export_records(many), schema)
    assert typed.rdd.getNumPartitions() == many.count() > 8
    assert typed._jdf.queryExecution().optimizedPlan().toString().count("from_csv") <= 2  # headers and records
    assert exports.typed_csv_ingest(spark, sf0001).count() > 0


def test_starts_that_stand_still_are_left_alone(spark, monkeypatch):
    moved, real = [], peer_groups._means
    monkeypatch.setattr(peer_groups, "_means", lambda points, centres: moved.append(len(centres)) or real(points, centres))
    rows = [(f"c{i:03}", [(i * i % 97) / 97, (i * 31 % 89) / 89]) for i in range(200)]
    peer_groups.peer_groups(spark.createDataFrame(rows, "city string, shares array<double>"), 4).count()
    assert moved[0] == peer_groups.STARTS > moved[-1] and moved == sorted(moved, reverse=True)
