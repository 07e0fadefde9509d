"""Statements as they were known at a date, gated releases and sums along the code tree."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hromada.operators.cities import repair_codes
from hromada.operators.code_tree import code_tree_statement, tree_sums
from hromada.operators.compare import revenue_index
from hromada.plans import history, release, statements
from hromada.plans.tables import Tables


def rows_of(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_each_date_equals_a_rebuild_from_the_loads_before_it(spark, data_root, scratch, folder):
    base = f"{data_root}/{folder}"
    t = Tables(spark, base)
    dates = (date(2030, 1, 1), date(2022, 1, 15), date(2019, 1, 1), date(2022, 1, 15))
    got = history.statement_as_of(spark, base, dates).collect()
    assert {r.as_of for r in got} <= set(dates[:2])
    for day in dates[:2]:
        root = f"{scratch}/{day}"
        for name in ("income_lines", "expense_lines"):
            t.raw(name).where(F.col("loaded_at") < datetime(day.year, day.month, day.day)).write.parquet(f"{root}/{name}.parquet")
        t.budget_codes.write.parquet(f"{root}/budget_codes.parquet")
        t.code_ranges.write.parquet(f"{root}/code_ranges.parquet")
        want = statements.fiscal_indicators(spark, root).collect()
        assert sorted(str(tuple(r)) for r in want) == sorted(str(tuple(r)[1:]) for r in got if r.as_of == day), day


def test_a_release_holds_back_what_fails_and_replaces_itself(spark, sf001, scratch):
    first = release.gated_release(spark, sf001, scratch)
    before = rows_of(first)
    again = release.gated_release(spark, sf001, scratch)
    assert rows_of(again) == before
    rows = again.collect()
    assert rows_of(again.drop("is_released", "reasons")) == rows_of(statements.fiscal_indicators(spark, sf001))
    assert all(r.is_released == (r.reasons == []) and r.reasons == sorted(r.reasons) for r in rows)
    assert spark.read.parquet(f"{scratch}/released").count() == sum(r.is_released for r in rows) > 0
    assert spark.read.parquet(f"{scratch}/held").count() == sum(not r.is_released for r in rows) > 0
    by_city = {(r.city, r.rep_period): r for r in rows}
    for r in rows:
        earlier = [p for c, p in by_city if c == r.city and p.year == r.rep_period.year and p < r.rep_period]
        fell = bool(earlier) and round(r.total_revenues, 8) < round(by_city[r.city, max(earlier)].total_revenues, 8)
        assert ("revenues_fell" in r.reasons) == fell
        assert ("unclassified" in r.reasons) or r.unclassified is None


def test_subtotals_are_found_and_counted_once(spark):
    # A made-up ledger of one community with two budgets; 11000000 and 2100 are subtotals of the first only.
    lines = [("INC", "a", 11_000_000, 9), ("INC", "a", 11_010_100, 5), ("INC", "a", 11_020_000, None), ("INC", "b", 11_000_000, 3),
             ("INC", "a", None, 1), ("INC", "a", 0, 2), ("EXP", "a", 2100, None), ("EXP", "a", 2110, 4), ("EXP", "a", 999, 1)]
    df = spark.createDataFrame([(s, b, date(2024, 1, 1), c, None if v is None else Decimal(v)) for s, b, c, v in lines],
                               "side string, cod_budget string, rep_period date, code int, fakt_amt decimal(20,2)")
    got = {(r.side, r.code): (r.amount, r.n_subtotals, r.subtotal_gap)
           for r in code_tree_statement(tree_sums(df).withColumn("city", F.lit("Made-up town"))).collect()}
    assert got == {
        ("INC", 10_000_000): (8, 0, None), ("INC", 11_000_000): (8, 1, 4), ("INC", 11_010_000): (5, 0, None),
        ("INC", 11_010_100): (5, 0, None), ("INC", 11_020_000): (None, 0, None), ("INC", None): (1, 0, None),
        ("INC", 0): (2, 0, None), ("EXP", 2000): (4, 0, None), ("EXP", 2100): (4, 1, -4), ("EXP", 2110): (4, 0, None),
        ("EXP", 999): (1, 0, None)}


def test_ambiguous_codes_stay_open(spark):
    codes = spark.createDataFrame([("0100", "A"), ("0200", "B"), ("0101", "A"), ("77", "C")], "cod_budget string, city string")
    used = spark.createDataFrame([("100", 3), ("0000", 1), ("01000", 2), ("", 1), ("77", 5), ("7", 1), ("010", 4), ("010 ", 1)],
                                 "cod_budget string, n_rows long")
    got = {r.cod_budget: (r.candidates, r.repaired_code, r.city, r.n_rows) for r in repair_codes(used, codes).collect()}
    assert got == {"100": (["0100"], "0100", "A", 3), "0000": (["0100", "0200"], None, None, 1), "01000": (["0100"], "0100", "A", 2),
                   "": ([], None, None, 1), "7": (["77"], "77", "C", 1), "010": (["0100", "0101"], None, "A", 4),
                   "010 ": (["0100", "0101"], None, "A", 1)}


def test_new_and_lost_communities_do_not_move_the_index(spark):
    rows = [("A", 2021, 10.0), ("A", 2022, 12.0), ("New", 2022, 99.0), ("A", 2023, 6.0), ("New", 2023, 49.5), ("A", 2025, 8.0)]
    df = spark.createDataFrame([(c, date(y, 3, 1), v) for c, y, v in rows], "city string, rep_period date, total_revenues double")
    got = {r.rep_period.year: (r.n_cities, r.growth and round(r.growth, 9), r.revenue_index and round(r.revenue_index, 6))
           for r in revenue_index(df).collect()}
    assert got == {2021: (0, None, 100.0), 2022: (1, 0.2, 120.0), 2023: (2, -0.5, 60.0), 2025: (0, None, None)}
