"""Approximate reports, late rows, anomalies, forecasts, CSV scans and plan shape."""

from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from hromada.operators.quality import late_rows
from hromada.plans import checks, statements
from hromada.plans.tables import Tables
from hromada.sources.csv import scan_typed_csv
from hromada.sources.feeds import BUDGET_CODES_SCHEMA, FEEDS


def test_approx_budget_counts_within_five_percent(spark, sf001):
    t = Tables(spark, sf001)
    approx = {(r.feed, r.rep_period): r.approx_budgets
              for r in checks.approx_reporting_budgets(spark, sf001).collect()}
    exact = {}
    for name in FEEDS:
        for r in t.current(name).groupBy("rep_period").agg(F.countDistinct("cod_budget").alias("n")).collect():
            exact[(name, r.rep_period)] = r.n
    assert set(approx) == set(exact)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n


def test_amount_quantiles_are_members_within_rank_bound(spark, sf001):
    from hromada.operators.classify import classify_lines

    t = Tables(spark, sf001)
    lines = classify_lines(t.lines(), t.rules, (1,)).where(
        "fund_typ = 'T' AND fakt_amt IS NOT NULL AND label_l1 IS NOT NULL"
    ).select("side", "label_l1", F.col("fakt_amt").cast("double").alias("a")).toPandas()
    got = checks.approx_line_amount_quantiles(spark, sf001).toPandas()
    assert len(got) == lines.groupby(["side", "label_l1"]).ngroups
    for r in got.itertuples():
        values = sorted(lines[(lines.side == r.side) & (lines.label_l1 == r.label)].a)
        n = len(values)
        assert r.n_lines == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions, (r.label, q, v)
            assert min(abs(p - q * n) for p in positions) <= 0.01 * n + 1


def test_late_rows_against_brute_force(spark):
    # Made-up loads of two budgets: period, load time and row count.
    loads = [
        ("income_lines", "B1", date(2023, 1, 1), datetime(2023, 2, 10), 3),
        ("income_lines", "B1", date(2023, 2, 1), datetime(2023, 3, 10), 2),
        ("income_lines", "B1", date(2023, 1, 1), datetime(2023, 4, 1), 4),   # late: Feb loaded earlier
        ("income_lines", "B1", date(2023, 3, 1), datetime(2023, 3, 5), 1),   # makes Feb's load late too
        ("income_lines", "B2", date(2023, 1, 1), datetime(2023, 2, 1), 5),
        ("expense_lines", "B1", date(2023, 1, 1), datetime(2023, 5, 1), 2),  # other feed: not late
    ]
    df = spark.createDataFrame(loads, "feed string, cod_budget string, rep_period date, loaded_at timestamp, n long")
    got = {(r.feed, r.cod_budget, r.rep_period): (r.n_late_rows, r.first_late_at)
           for r in late_rows(df).collect()}
    want = {}
    for f, b, p, t, n in loads:
        if any(f2 == f and b2 == b and p2 > p and t2 < t for f2, b2, p2, t2, _ in loads):
            cnt, first = want.get((f, b, p), (0, None))
            want[(f, b, p)] = (cnt + n, t if first is None else min(first, t))
    assert got == want


def test_csv_round_trip_keeps_leading_zeros(spark, sf001, scratch):
    codes = Tables(spark, sf001).budget_codes
    codes.write.option("header", True).csv(f"{scratch}/codes")
    back = scan_typed_csv(spark, f"{scratch}/codes", BUDGET_CODES_SCHEMA)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, codes.collect()))
    assert any(r.cod_budget.startswith("0") for r in back.collect())


def test_rules_csv_keeps_file_order_and_quoted_labels(spark, scratch):
    from hromada.operators.classify import RuleBook, classify_lines
    from hromada.sources.csv import scan_category_rules

    # Made-up rules export with CRLF line ends and a quoted label holding commas.
    text = ("CATEG,NAME_TYPE,BREAK_START,BREAK_END\r\n"
            "EXP,Wages,0,2199\r\n"
            "EXP,\"Transfers, grants, other\",2200,2999\r\n"
            "INC,Taxes,0,19999999\r\n")
    path = f"{scratch}/rules.csv"
    with open(path, "w", newline="") as fh:
        fh.write(text)
    rules = scan_category_rules(spark, path, level=1)
    rows = rules.orderBy("rule_id").collect()
    assert [(r.rule_id, r.categ, r.name_type, r.break_end) for r in rows] == [
        (1, "EXP", "Wages", 2199), (2, "EXP", "Transfers, grants, other", 2999), (3, "INC", "Taxes", 19999999)]
    book = RuleBook.from_df(rules)
    df = spark.createDataFrame([("EXP", 2500), ("INC", 5)], "side string, code int")
    assert [r.label_l1 for r in classify_lines(df, book, (1,)).collect()] == ["Transfers, grants, other", "Taxes"]


def test_indicator_panel_csv_feeds_the_comparison(spark, sf001, scratch):
    from hromada.operators import compare as cmp
    from hromada.plans.statements import indicator_panel
    from hromada.sources.csv import scan_indicator_panel

    panel = indicator_panel(spark, sf001)
    panel.write.option("header", True).csv(f"{scratch}/panel")
    back = scan_indicator_panel(spark, f"{scratch}/panel")
    a = sorted(map(tuple, cmp.yoy_change(back).collect()))
    b = sorted(map(tuple, cmp.yoy_change(panel).collect()))
    assert len(a) == len(b) and all(x[:2] == y[:2] for x, y in zip(a, b))
    for x, y in zip(a, b):
        assert x[3] == pytest.approx(y[3], rel=1e-12)


def test_statement_joins_the_lookup_without_shuffling_the_ledger(spark, sf0001):
    plan = statements.fiscal_indicators(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
