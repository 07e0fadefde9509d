"""Small hand-built ledgers for the tests.

All names, codes and amounts here are made up for the tests.
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from hromada.sources.feeds import CODE_RANGES_SCHEMA, EXPENSE, INCOME

# Level-1 rules invented for the tests, on round numbers: (side, label, break_end). One label
# per side comes twice, and codes above the last break belong to nothing.
TEST_RULES_L1 = [
    ("EXP", "Staff costs", 1000),
    ("EXP", "Purchases of materials", 2000),
    ("EXP", "Utility payments", 3000),
    ("EXP", "Other opex", 4000),
    ("EXP", "Interest", 5000),
    ("EXP", "Outgoing transfers", 6000),
    ("EXP", "Other opex", 7000),
    ("EXP", "Capex", 8000),
    ("INC", "Tax revenues", 10_000_000),
    ("INC", "Non-tax revenues", 20_000_000),
    ("INC", "Capital revenues", 30_000_000),
    ("INC", "Incoming transfers", 40_000_000),
    ("INC", "Non-tax revenues", 45_000_000),
]

# Level-2 rules invented for the tests; the last income rule starts inside its neighbour.
TEST_RULES_L2 = [
    ("INC", "Tax on wages", 0, 3_000_000),
    ("INC", "Tax on shops", 3_000_001, 6_000_000),
    ("INC", "Tax on land", 6_000_001, 7_000_000),
    ("INC", "Tax on shops", 6_500_000, 10_000_000),
    ("EXP", "People", 0, 1000),
    ("EXP", "Things", 1001, 8000),
]


def rules_df(spark: SparkSession) -> DataFrame:
    rows = []
    rid = 1
    prev = {}
    for side, label, end in TEST_RULES_L1:
        rows.append((rid, 1, side, label, prev.get(side, 0) + (1 if side in prev else 0), end))
        prev[side] = end
        rid += 1
    for side, label, start, end in TEST_RULES_L2:
        rows.append((100 + rid, 2, side, label, start, end))
        rid += 1
    return spark.createDataFrame(rows, CODE_RANGES_SCHEMA)


M = Decimal(1_000_000)


def _line(feed, period, fund, budget, code, millions, loaded=datetime(2024, 12, 1)):
    amount = None if millions is None else (Decimal(str(millions)) * M).quantize(Decimal("0.01"))
    values = {
        "rep_period": period, "fund_typ": fund, "cod_budget": budget, feed.code: code,
        feed.name: "made-up name", "zat_amt": None, "fakt_amt": amount,
        "done_corr_year_pct": None, "loaded_at": loaded,
    }
    return tuple(values.get(c) for c in feed.columns)


def current_schema(feed):
    from pyspark.sql import types as T
    fields = [T.StructField("rep_period", T.DateType())] + [
        f for f in feed.schema.fields if f.name != "rep_period"]
    order = {c: i for i, c in enumerate(feed.columns)}
    return T.StructType(sorted(fields, key=lambda f: order[f.name]))


# Worked example: communities A, B and C, values in millions.
A, B, C = "0000000001", "0000000002", "0000000003"
WORKED_INCOME = [
    (date(2021, 3, 1), "T", A, 5_000_000, 100), (date(2024, 3, 1), "T", A, 5_000_000, 150),
    (date(2021, 2, 1), "T", B, 5_000_000, 40), (date(2024, 2, 1), "T", B, 5_000_000, 30),
    (date(2024, 3, 1), "T", C, 5_000_000, 12),
    (date(2021, 3, 1), "C", A, 5_000_000, 90),
    (date(2021, 3, 1), "T", A, 15_000_000, 10), (date(2024, 3, 1), "T", A, 15_000_000, 8),
    (date(2021, 3, 1), "T", A, 35_000_000, 30), (date(2024, 3, 1), "T", A, 35_000_000, 20),
    (date(2021, 3, 1), "T", A, 25_000_000, 5), (date(2024, 3, 1), "T", A, 25_000_000, 7),
]
WORKED_EXPENSE = [
    (date(2021, 3, 1), "T", A, 500, 60), (date(2024, 3, 1), "T", A, 500, 85),
    (date(2021, 3, 1), "T", A, 1500, 10), (date(2024, 3, 1), "T", A, 1500, 12),
    (date(2021, 3, 1), "T", A, 3500, 4), (date(2024, 3, 1), "T", A, 3500, 3),
    (date(2021, 3, 1), "T", A, 2500, 6), (date(2024, 3, 1), "T", A, 2500, 9),
    (date(2024, 3, 1), "T", A, 4500, 2),
    (date(2021, 3, 1), "T", A, 5500, 15), (date(2024, 3, 1), "T", A, 5500, 15),
    (date(2021, 3, 1), "T", A, 7500, 25), (date(2024, 3, 1), "T", A, 7500, 40),
]


def current_lines(spark: SparkSession, feed, rows) -> DataFrame:
    data = [_line(feed, p, f, b, c, v) for p, f, b, c, v in rows]
    return spark.createDataFrame(data, current_schema(feed))


def worked_example(spark: SparkSession):
    income = current_lines(spark, INCOME, WORKED_INCOME)
    expense = current_lines(spark, EXPENSE, WORKED_EXPENSE)
    codes = spark.createDataFrame([(A, "A"), (B, "B"), (C, "C")], "cod_budget string, city string")
    return income, expense, codes
