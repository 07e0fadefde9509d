"""Period parsing, ingest rules and report labels."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from hromada.functions import labels as lbl
from hromada.functions.periods import parse_period, period_problem
from hromada.operators import ingest as ing
from hromada.sources.feeds import INCOME


def test_period_parsing(spark):
    cases = [
        ("05.2023", date(2023, 5, 1), None),
        ("5.2023", date(2023, 5, 1), None),
        (" 12.2020 ", date(2020, 12, 1), None),
        ("\t01.2021 ", date(2021, 1, 1), None),
        ("2023-05", None, "not a MM.YYYY period"),
        ("07.2O22", None, "not a MM.YYYY period"),
        ("13.2023", None, "month out of range"),
        ("00.2023", None, "month out of range"),
        ("", None, "missing period"),
        ("   ", None, "missing period"),
        (None, None, "missing period"),
        ("1.2.2023", None, "not a MM.YYYY period"),
        ("005.2023", None, "not a MM.YYYY period"),
        ("05.20233", None, "not a MM.YYYY period"),
        ("+5.2023", None, "not a MM.YYYY period"),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "p string")
    got = df.select(parse_period(F.col("p")).alias("d"), period_problem(F.col("p")).alias("r")).collect()
    assert [(r.d, r.r) for r in got] == [(c[1], c[2]) for c in cases]


def _raw(period, fund, budget, code, amount, loaded, name="n"):
    values = {
        "rep_period": period, "fund_typ": fund, "cod_budget": budget, "cod_inco": code,
        "name_inc": name, "zat_amt": None, "plans_amt": None,
        "fakt_amt": None if amount is None else Decimal(amount), "done_corr_year_pct": None,
        "loaded_at": loaded,
    }
    return tuple(values[c] for c in INCOME.columns)


def test_current_version_and_quarantine(spark):
    # Made-up feed rows: a copy, a re-publication, a tie on load time, a NULL
    # amount, a NULL code and two bad periods.
    t1, t2 = datetime(2024, 2, 5), datetime(2024, 3, 9)
    rows = [
        _raw("01.2024", "T", "0100000000", 11010100, "10.00", t1),
        _raw("01.2024", "T", "0100000000", 11010100, "10.00", t1),           # copy
        _raw(" 1.2024", "T", "0100000000", 11010100, "12.00", t2),           # newer version
        _raw("01.2024", "T", "0100000000", 11020000, "5.00", t1),
        _raw("01.2024", "T", "0100000000", 11020000, "7.00", t1),            # tie: larger wins
        _raw("01.2024", "T", "0100000000", 11030000, None, t1),
        _raw("01.2024", "T", "0100000000", 11030000, "1.00", t1),            # NULL amount loses
        _raw("01.2024", "T", "0100000000", None, "3.00", t1),
        _raw("01.2024", "T", "0100000000", None, "4.00", t2),                # NULL code is one line
        _raw("2024-01", "T", "0100000000", 11010100, "99.00", t2),
        _raw("13.2024", "T", "0100000000", 11010100, "99.00", t2),
    ]
    raw = spark.createDataFrame(rows, INCOME.schema)
    cur = {(r.cod_inco): r for r in ing.ingest(raw, INCOME).collect()}
    assert set(cur) == {11010100, 11020000, 11030000, None}
    assert cur[11010100].fakt_amt == Decimal("12.00") and cur[11010100].rep_period == date(2024, 1, 1)
    assert cur[11020000].fakt_amt == Decimal("7.00")
    assert cur[11030000].fakt_amt == Decimal("1.00")
    assert cur[None].fakt_amt == Decimal("4.00")
    q = ing.quarantine(raw).collect()
    assert sorted(r.reason for r in q) == ["month out of range", "not a MM.YYYY period"]
    assert {r.rep_period for r in q} == {"2024-01", "13.2024"}


def test_report_labels(spark):
    df = spark.createDataFrame(
        [(0.271429, -1234.5), (-0.25, 1234.0), (0.0, 52.0), (None, 0.5), (0.00049, 0.0),
         (1.0, 999.0), (None, None), (-0.0004, -52000.0), (0.5, 1_250_000.0)],
        "p double, v double")
    got = df.select(
        lbl.signed_percent(F.col("p")).alias("pct"),
        lbl.grouped_integer(F.col("v")).alias("grp"),
        lbl.si_short(F.col("v")).alias("si"),
    ).collect()
    assert [r.pct for r in got] == ["+27.1%", "-25.0%", "+0.0%", None, "+0.0%", "+100.0%", None,
                                    "+0.0%", "+50.0%"]
    assert [r.grp for r in got] == ["-1,235", "1,234", "52", "1", "0", "999", None, "-52,000",
                                    "1,250,000"]
    assert [r.si for r in got] == ["-1.2k", "1.2k", "52", "500m", "0.0", "1.0k", None, "-52k", "1.3M"]
