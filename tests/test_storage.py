"""Stored tables: ingest, publishing, merges, incremental refresh and lineage."""

import os
import time

import pytest
from pyspark.sql import functions as F

from hromada.operators import ingest as ing
from hromada.operators.cities import lineage_groups
from hromada.plans import statements, storage
from hromada.plans.tables import Tables
from hromada.sources.feeds import FEEDS
from hromada.streaming import incremental
from hromada.streaming.batches import BATCH, Progress, read_batches
from hromada.streaming.maintain import RAW_SCHEMA, quarantined, with_period_columns


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_ingest_writes_quarantine_and_year_partitions(spark, sf001, scratch):
    out = f"{scratch}/ingest"
    cur = storage.ingest_feed(spark, sf001, "income_lines", out)
    assert cur.columns == FEEDS["income_lines"].columns
    years = sorted(p for p in os.listdir(f"{out}/current") if p.startswith("year="))
    assert years and all(p[5:].isdigit() for p in years)
    q = spark.read.parquet(f"{out}/quarantine")
    assert q.where(F.col("reason").isNull()).count() == 0
    raw = Tables(spark, sf001).raw("income_lines")
    assert q.count() == ing.quarantine(raw).count()
    assert q.count() + ing.valid_rows(raw, FEEDS["income_lines"]).count() == raw.count()


def test_publish_is_idempotent(spark, sf0001, scratch):
    out = f"{scratch}/publish"
    first = storage.publish_indicators(spark, sf0001, out).count()
    second = storage.publish_indicators(spark, sf0001, out).count()
    expected = statements.fiscal_indicators(spark, sf0001).count()
    assert first == second == expected
    assert spark.read.json(f"{out}/indicators_json").count() == expected


@pytest.mark.parametrize("unit", ["year", "quarter"])
def test_merged_revisions_equal_ingest_for_any_batching(spark, sf0001, scratch, unit):
    merged = incremental.merge_revisions(spark, sf0001, "income_lines", f"{scratch}/m-{unit}", unit)
    expected = Tables(spark, sf0001).current("income_lines")
    assert rows_of(merged) == rows_of(expected)


def stored_loads(spark, state, schema):
    return read_batches(spark, f"{state}/loads", with_period_columns(schema))


def test_merging_loads_again_changes_nothing(spark, sf0001, scratch, monkeypatch):
    feed = FEEDS["expense_lines"]
    before = rows_of(incremental.merge_revisions(spark, sf0001, "expense_lines", scratch, "year"))
    again = Progress(spark, f"{scratch}/progress")
    again.last_loads = {}  # forgets what is done, so every load comes once more
    monkeypatch.setattr(incremental, "Progress", lambda *_: again)
    assert rows_of(incremental.merge_revisions(spark, sf0001, "expense_lines", scratch, "year")) == before
    loads = stored_loads(spark, scratch, feed.schema)
    assert loads.count() == 2 * Tables(spark, sf0001).raw("expense_lines").count()


def test_incremental_refresh_resumes_and_equals_full_rebuild(spark, sf0001, scratch):
    state = f"{scratch}/refresh"
    partial = incremental.incremental_statement_refresh(spark, sf0001, state, "year", max_batches=2)
    n_partial = partial.count()
    final = incremental.incremental_statement_refresh(spark, sf0001, state, "year")
    full = statements.fiscal_indicators(spark, sf0001)
    assert 0 < n_partial < full.count()
    got = {(r.city, r.rep_period): r for r in final.collect()}
    want = {(r.city, r.rep_period): r for r in full.collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        for c in full.columns[2:]:
            assert got[k][c] == pytest.approx(w[c], rel=1e-12, abs=1e-9) if w[c] is not None else got[k][c] is None
    # A further run finds nothing new and changes nothing.
    again = incremental.incremental_statement_refresh(spark, sf0001, state, "year")
    assert again.count() == full.count()


@pytest.mark.parametrize("step", ["write_batch", "write_partitioned", "last_loads"])
def test_a_stopped_run_loses_and_doubles_nothing(spark, sf0001, scratch, monkeypatch, step):
    """Stop after the step was done; then run again."""
    incremental.merge_revisions(spark, sf0001, "income_lines", scratch, "year", max_batches=2)
    real = getattr(incremental, step)

    def stop(*args):
        real(*args)
        raise RuntimeError("stopped")

    with monkeypatch.context() as m, pytest.raises(RuntimeError, match="stopped"):
        m.setattr(incremental, step, stop)
        incremental.merge_revisions(spark, sf0001, "income_lines", scratch, "year")
    merged = incremental.merge_revisions(spark, sf0001, "income_lines", scratch, "year")
    raw = Tables(spark, sf0001).raw("income_lines")
    assert rows_of(merged) == rows_of(Tables(spark, sf0001).current("income_lines"))
    aside = quarantined(stored_loads(spark, scratch, FEEDS["income_lines"].schema)).drop(BATCH)
    want = ing.quarantine(raw)
    assert rows_of(aside.select(*want.columns)) == rows_of(want)


def test_a_feed_that_arrives_late_is_read_in_full(spark, sf0001, scratch):
    """Expenses arrive only after all income loads are done, with one batch repeated."""
    t = Tables(spark, sf0001)
    for name in ("budget_codes", "code_ranges", "income_lines"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    t.raw("expense_lines").limit(0).write.parquet(f"{scratch}/expense_lines.parquet")
    state = f"{scratch}/state"
    incremental.incremental_statement_refresh(spark, scratch, state, "year")
    t.raw("expense_lines").write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
        f"{scratch}/expense_lines.parquet")
    final = incremental.incremental_statement_refresh(spark, scratch, state, "year")
    assert rows_of(final) == rows_of(statements.fiscal_indicators(spark, sf0001))
    raw = ing.quarantine(t.raw("income_lines")).count() + ing.quarantine(t.raw("expense_lines")).count()
    assert quarantined(stored_loads(spark, state, RAW_SCHEMA)).count() == raw


def test_batches_of_one_hour_and_a_clock_change(spark, scratch, monkeypatch):
    """Loads around the end of summer time are each taken once, in any local time zone."""
    monkeypatch.setenv("TZ", "Europe/Kyiv")
    time.tzset()
    try:
        loads = spark.sql("select timestamp_micros(1729987200000000 + id * 1800000000) as loaded_at from range(8)")
        progress, seen = Progress(spark, f"{scratch}/progress"), []
        while batch := progress.pending(loads, F.lit("all"), "hour"):
            seen.append(batch.count())
            progress.finish({"all": batch.agg(F.max(F.unix_micros("loaded_at"))).first()[0]})
        assert seen == [2, 2, 2, 2] and Progress(spark, f"{scratch}/progress").next_batch == 4
    finally:
        monkeypatch.undo()
        time.tzset()


def test_a_long_chain_of_codes_is_one_group(spark):
    codes = ["7" + "0" * n for n in range(9, 130)]
    df = spark.createDataFrame([(c, "Made-up town") for c in codes] + [("8123456789", "Alone")],
                               "cod_budget string, city string")
    groups = {r.cod_budget: (r.group_id, r.group_size) for r in lineage_groups(df).collect()}
    assert groups == {c: (codes[0], len(codes)) for c in codes} | {"8123456789": ("8123456789", 1)}


def test_code_lineage_matches_brute_force(spark, odd):
    codes = Tables(spark, odd).budget_codes
    got = {r.cod_budget: r for r in storage.code_lineage_groups(spark, odd).collect()}
    rows = codes.collect()
    # Union-find over all pairs of this small lookup.
    parent = {r.cod_budget: r.cod_budget for r in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    names = list(parent)
    for a in names:
        for b in names:
            linked = b == a + "0" or (len(a) == 10 and len(b) == 10 and a[:8] == b[:8]
                                      and a.endswith("00") and b.endswith("10"))
            if linked:
                parent[find(a)] = find(b)
    groups = {}
    for n in names:
        groups.setdefault(find(n), []).append(n)
    city = {r.cod_budget: r.city for r in rows}
    for members in groups.values():
        gid = min(members)
        cities = sorted({city[m] for m in members})
        for m in members:
            assert got[m].group_id == gid and got[m].group_size == len(members)
            assert list(got[m].cities) == cities
