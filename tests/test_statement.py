"""Statement, indicators, comparisons and the waterfall on a hand-sized ledger."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from hromada.operators import compare as cmp
from hromada.operators import statement as st
from hromada.operators.classify import RuleBook, classify_lines
from hromada.operators.waterfall import surplus_waterfall

from ledgers import worked_example, rules_df


@pytest.fixture(scope="module")
def fiscal(spark):
    income, expense, codes = worked_example(spark)
    book = RuleBook.from_df(rules_df(spark))
    return st.fiscal_table(income, expense, codes, book).drop("fund_typ").cache()


def by_key(df, *key):
    if len(key) == 1:
        return {r[key[0]]: r for r in df.collect()}
    return {tuple(r[k] for k in key): r for r in df.collect()}


def test_indicators_of_worked_example(fiscal):
    rows = by_key(fiscal, "city", "rep_period")
    expected = {
        ("A", date(2021, 3, 1)): (140, 45),
        ("A", date(2024, 3, 1)): (178, 52),
        ("B", date(2021, 2, 1)): (40, 40),
        ("B", date(2024, 2, 1)): (30, 30),
        ("C", date(2024, 3, 1)): (12, 12),
    }
    assert set(rows) == set(expected)
    for k, (rev, surplus) in expected.items():
        assert rows[k].total_revenues == pytest.approx(rev)
        assert rows[k].current_surplus == pytest.approx(surplus)
    a21 = rows[("A", date(2021, 3, 1))]
    assert a21.interest == 0.0            # only interest is zero-filled
    assert a21.capex == pytest.approx(-25)
    assert a21.capital_revenues == pytest.approx(5)
    assert a21.unclassified is None


def test_waterfall_bridges_base_to_current(fiscal):
    wf = surplus_waterfall(fiscal, 2021, 2024)
    rows = sorted(wf.collect(), key=lambda r: (r.city, r.step))
    assert {r.city for r in rows} == {"A", "C"}   # B has not reported March 2024
    a = [r for r in rows if r.city == "A"]
    assert [r.step for r in a] == list(range(11))
    assert a[0].key == "Current surplus \n3m 2021" and a[10].key == "Current surplus \n3m 2024"
    values = [45, 50, -2, -10, -25, -2, 1, -3, 0, -2, 52]
    accus = [45, 95, 93, 83, 58, 56, 57, 54, 54, 52, 52]
    priors = [0, 45, 95, 93, 83, 58, 56, 57, 54, 54, 0]
    kinds = ["Total", "Increase", "Decrease", "Decrease", "Decrease", "Decrease",
             "Increase", "Decrease", "Increase", "Decrease", "Total"]
    assert [r.value for r in a] == pytest.approx(values)
    assert [r.accu for r in a] == pytest.approx(accus)
    assert [r.prior for r in a] == pytest.approx(priors)
    assert [r.kind for r in a] == kinds
    assert a[0].next_key == "Tax revenues" and a[10].next_key is None
    # Opening plus the nine changes equals closing.
    assert sum(r.value for r in a[:10]) == pytest.approx(a[10].value)
    c = [r for r in rows if r.city == "C"]
    assert all(r.value is None and r.accu is None and r.prior == 0 for r in c[:10])
    assert c[10].value == pytest.approx(12) and c[10].accu == pytest.approx(12)


def test_yoy_change_per_city_latest_month(fiscal):
    panel = st.indicator_panel(fiscal)
    rows = by_key(cmp.yoy_change(panel, "income", 2024, 2021), "city")
    assert rows["A"].month == 3 and rows["A"].pct_change == pytest.approx(38 / 140)
    assert rows["A"].is_growth and rows["A"].label == "3m 2024"
    assert rows["B"].month == 2 and rows["B"].pct_change == pytest.approx(-0.25)
    assert not rows["B"].is_growth and rows["B"].label == "2m 2024"
    assert rows["C"].base is None and rows["C"].pct_change is None and not rows["C"].is_growth


def test_base_year_must_be_earlier(fiscal):
    panel = st.indicator_panel(fiscal)
    for base in (2023, 2024):
        with pytest.raises(ValueError):
            cmp.yoy_change(panel, "income", 2023, base)
        with pytest.raises(ValueError):
            surplus_waterfall(fiscal, base, 2023)


def test_overlay_keeps_the_day_and_marks_last_point(fiscal):
    ov = cmp.seasonal_overlay(fiscal, "current_surplus", "A")
    rows = sorted(ov.collect(), key=lambda r: r.rep_period)
    assert [r.overlay_date for r in rows] == [date(2021, 3, 1), date(2021, 3, 1)]
    assert [r.value for r in rows] == pytest.approx([45, 52])
    assert all(r.is_last for r in rows) and rows[0].month_name == "Mar"


def test_null_amount_makes_category_null(spark):
    from ledgers import A, current_lines
    from hromada.sources.feeds import EXPENSE, INCOME

    income = current_lines(spark, INCOME, [
        (date(2024, 1, 1), "T", A, 5_000_000, 10), (date(2024, 1, 1), "T", A, 5_000_100, None),
        (date(2024, 1, 1), "T", A, 60000000, 5),
    ])
    expense = current_lines(spark, EXPENSE, [
        (date(2024, 1, 1), "T", A, 10000, 2), (date(2024, 1, 1), "T", A, 7500, 1),
    ])
    codes = spark.createDataFrame([(A, "A")], "cod_budget string, city string")
    book = RuleBook.from_df(rules_df(spark))
    row = st.fiscal_table(income, expense, codes, book).first()
    assert row.tax_revenues is None               # one NULL amount poisons the category
    assert row.unclassified == pytest.approx(3)    # 5 income - 2 expense, both unlabelled
    assert row.total_revenues == 0.0
    assert row.current_surplus == pytest.approx(3)
    assert row.interest == 0.0 and row.staff_costs is None and row.capex == pytest.approx(-1)


def test_classification_boundaries(spark):
    book = RuleBook.from_df(rules_df(spark))
    codes = [0, 1, 1000, 1001, 5999, 6001, 7000, 7001, 8000, 8001, None, -5]
    df = spark.createDataFrame([("EXP", c) for c in codes], "side string, code int")
    got = [r.label_l1 for r in classify_lines(df, book, (1,)).collect()]
    assert got == [None, "Staff costs", "Staff costs", "Purchases of materials", "Outgoing transfers",
                   "Other opex", "Other opex", "Capex", "Capex", None, None, None]
    inc = spark.createDataFrame([("INC", 7_000_000), ("INC", 7_000_001), ("INC", 6_000_000)],
                                "side string, code int")
    labels = [r.label_l2 for r in classify_lines(inc, book, (2,)).collect()]
    assert labels == ["Tax on land", "Tax on shops", "Tax on shops"]


def test_classification_keeps_row_count(spark, sf001):
    from hromada.plans.tables import Tables

    t = Tables(spark, sf001)
    lines = t.lines()
    assert classify_lines(lines, t.rules).count() == lines.count()


def test_long_statement_sums_to_signed_ledger(spark, sf001):
    from hromada.plans import statements
    from hromada.plans.tables import Tables
    from hromada.operators.cities import attach_city

    t = Tables(spark, sf001)
    used = attach_city(t.lines().where("fund_typ = 'T'"), t.budget_codes, how="inner")
    ledger_total = used.select(
        F.sum(F.when(F.col("side") == "EXP", -F.col("fakt_amt")).otherwise(F.col("fakt_amt")))
    ).first()[0]
    long = statements.long_statement(spark, sf001)
    # Rows with a NULL value hold a NULL amount; the others must add up.
    nulls = long.where(F.col("value").isNull()).count()
    total = long.agg(F.sum("value")).first()[0]
    if nulls == 0:
        assert total == pytest.approx(float(ledger_total) / 1e6, rel=1e-9)
    positions = [r.position for r in long.orderBy("position").collect()]
    assert positions == list(range(1, len(positions) + 1))


def test_step_notes(spark, sf0001):
    from hromada.plans import comparisons

    steps = {(r.city, r.step): r for r in comparisons.surplus_waterfall(spark, sf0001).collect()}
    notes = comparisons.waterfall_step_notes(spark, sf0001).collect()
    assert len(notes) == len(steps)
    for r in notes:
        step = steps[(r.city, r.step)]
        assert (r.value_label is None) == (step.value is None) == (r.note is None)
        assert r.note is None or (r.note.startswith(step.key + "\n") and r.note.endswith(r.total_label))
        assert r.value_label != "-0" and r.total_label != "-0"
