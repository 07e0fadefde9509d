"""Budget statements and fiscal indicators.

From the current income and expense lines of the all-funds total (fund 'T')
the statement gives, per community and month, one signed value per coarse
category in millions: income positive, expense negative. A category is NULL
when it has no lines or when any of its amounts is NULL; unlabelled amounts of
both sides go to ``unclassified``. Interest alone is zero-filled.

Plan shape: lines are first summed per budget, month, fund and label. That
aggregation runs map-side before its shuffle, so what crosses the network is a
few rows per budget-month, however large or skewed the ledger. Only then is
the community attached (a size-checked broadcast of the code lookup) and the
parts summed per community and month, with one conditional aggregate per
label instead of a separate pivot shuffle. Sums stay exact decimals until the
final projection to doubles.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hromada.functions.money import to_millions
from hromada.operators.cities import attach_city
from hromada.operators.classify import RuleBook, snake

UNCLASSIFIED = "unclassified"


@dataclass(frozen=True)
class IndicatorSpec:
    """Which coarse categories make up the fiscal indicators."""

    revenue_labels: tuple[str, ...] = ("Tax revenues", "Non-tax revenues", "Incoming transfers")
    capital_labels: tuple[str, ...] = ("Capital revenues", "Capex")
    zero_fill_labels: tuple[str, ...] = ("Interest",)
    transfer_label: str = "Incoming transfers"


DEFAULT_SPEC = IndicatorSpec()


def ledger_lines(income_current: DataFrame, expense_current: DataFrame) -> DataFrame:
    """Current income and expense rows stacked: side, cod_budget, rep_period,
    fund_typ, code, fakt_amt, zat_amt."""
    inc = income_current.select(
        F.lit("INC").alias("side"), "cod_budget", "rep_period", "fund_typ",
        F.col("cod_inco").alias("code"), "fakt_amt", "zat_amt",
    )
    exp = expense_current.select(
        F.lit("EXP").alias("side"), "cod_budget", "rep_period", "fund_typ",
        F.col("cod_cons_ek").alias("code"), "fakt_amt", "zat_amt",
    )
    return inc.unionByName(exp)


def signed_amount(side: str = "side", amount: str = "fakt_amt") -> Column:
    """Income as published, expense negated."""
    return F.when(F.col(side) == "EXP", -F.col(amount)).otherwise(F.col(amount))


def label_parts(lines: DataFrame, book: RuleBook, level: int = 1,
                funds: tuple[str, ...] = ("T",)) -> DataFrame:
    """Signed sums per budget, month, fund and label, with line counts.

    Columns: cod_budget, rep_period, fund_typ, categ, label, amt, n, n_amt
    (n counts lines, n_amt lines with an amount; they differ when an amount is
    NULL). ``categ`` is the label's side, NULL for unlabelled lines.
    """
    label = book.label_for_side(F.col("side"), F.col("code"), level)
    return (
        lines.where(F.col("fund_typ").isin(*funds))
        .select(
            "cod_budget", "rep_period", "fund_typ",
            F.when(label.isNotNull(), F.col("side")).alias("categ"),
            label.alias("label"),
            signed_amount().alias("signed"),
        )
        .groupBy("cod_budget", "rep_period", "fund_typ", "categ", "label")
        .agg(
            F.sum("signed").alias("amt"),
            F.count(F.lit(1)).alias("n"),
            F.count("signed").alias("n_amt"),
        )
    )


def city_parts(parts: DataFrame, budget_codes: DataFrame) -> DataFrame:
    """Attach the community; parts of budgets without one drop out."""
    return attach_city(parts, budget_codes, how="inner")


def long_values(parts_with_city: DataFrame) -> DataFrame:
    """Exact signed value per city, month, fund and label (NULL label kept).

    Columns: city, rep_period, fund_typ, categ, label, amount (decimal, NULL
    when any summed amount is NULL), n_lines.
    """
    g = parts_with_city.groupBy("city", "rep_period", "fund_typ", "categ", "label").agg(
        F.sum("amt").alias("amt"), F.sum("n").alias("n"), F.sum("n_amt").alias("n_amt"),
    )
    return g.select(
        "city", "rep_period", "fund_typ", "categ", "label",
        F.when(F.col("n") == F.col("n_amt"), F.col("amt")).alias("amount"),
        F.col("n").alias("n_lines"),
    )


def wide_values(parts_with_city: DataFrame, labels: list[str]) -> DataFrame:
    """One row per city, month and fund; one exact decimal column per label.

    Column names are the labels in snake case plus ``unclassified``; a label
    without lines, or with a NULL amount, is NULL.
    """
    aggs = []
    tests = [(snake(lb), F.col("label") == lb) for lb in labels]
    tests.append((UNCLASSIFIED, F.col("label").isNull()))
    for name, test in tests:
        aggs += [
            F.sum(F.when(test, F.col("amt"))).alias(f"{name}__amt"),
            F.sum(F.when(test, F.col("n"))).alias(f"{name}__n"),
            F.sum(F.when(test, F.col("n_amt"))).alias(f"{name}__nn"),
        ]
    g = parts_with_city.groupBy("city", "rep_period", "fund_typ").agg(*aggs)
    cols = [
        F.when(F.col(f"{name}__n") == F.col(f"{name}__nn"), F.col(f"{name}__amt")).alias(name)
        for name, _ in tests
    ]
    return g.select("city", "rep_period", "fund_typ", *cols)


def with_indicators(wide: DataFrame, labels: list[str], spec: IndicatorSpec = DEFAULT_SPEC) -> DataFrame:
    """Zero-fill, then add total_revenues and current_surplus (exact decimals)."""
    names = [snake(lb) for lb in labels]
    zero = {snake(lb) for lb in spec.zero_fill_labels}
    filled = wide.withColumns({
        n: F.coalesce(F.col(n), F.lit(0).cast("decimal(38,2)")) for n in names if n in zero
    })
    revenue = [snake(lb) for lb in spec.revenue_labels if snake(lb) in names]
    capital = {snake(lb) for lb in spec.capital_labels}
    surplus = [n for n in names if n not in capital] + [UNCLASSIFIED]

    def total(cols: list[str]) -> Column:
        expr = F.lit(0).cast("decimal(38,2)")
        for c in cols:
            expr = expr + F.coalesce(F.col(c), F.lit(0).cast("decimal(38,2)"))
        return expr.cast("decimal(38,2)")

    return filled.withColumns({
        "total_revenues": total(revenue),
        "current_surplus": total(surplus),
    })


def in_millions(df: DataFrame, columns: list[str]) -> DataFrame:
    """Exact currency decimals to doubles in millions."""
    return df.withColumns({c: to_millions(F.col(c)) for c in columns})


def statement_labels(book: RuleBook, level: int = 1) -> list[str]:
    """Labels of a level in report order (income first)."""
    return [label for _, label in book.labels(level)]


def fiscal_table(income_current: DataFrame, expense_current: DataFrame, budget_codes: DataFrame,
                 book: RuleBook, funds: tuple[str, ...] = ("T",),
                 spec: IndicatorSpec = DEFAULT_SPEC) -> DataFrame:
    """Statement plus indicators per city, month and fund, in millions.

    Columns: city, rep_period, fund_typ, one column per level-1 label,
    unclassified, total_revenues, current_surplus.
    """
    return fiscal_from_lines(ledger_lines(income_current, expense_current), budget_codes, book, funds, spec)


def fiscal_from_lines(lines: DataFrame, budget_codes: DataFrame, book: RuleBook,
                      funds: tuple[str, ...] = ("T",), spec: IndicatorSpec = DEFAULT_SPEC) -> DataFrame:
    """As :func:`fiscal_table`, from current lines already in ledger shape."""
    return fiscal_from_parts(city_parts(label_parts(lines, book, 1, funds), budget_codes), book, spec)


def fiscal_from_parts(parts: DataFrame, book: RuleBook, spec: IndicatorSpec = DEFAULT_SPEC) -> DataFrame:
    """As :func:`fiscal_table`, from signed sums by label that have a community."""
    labels = statement_labels(book, 1)
    dec = with_indicators(wide_values(parts, labels), labels, spec)
    value_cols = [snake(lb) for lb in labels] + [UNCLASSIFIED, "total_revenues", "current_surplus"]
    return in_millions(dec, value_cols)


def statement_columns(book: RuleBook) -> list[str]:
    return [snake(lb) for lb in statement_labels(book, 1)] + [UNCLASSIFIED]


def indicator_panel(fiscal: DataFrame, spec: IndicatorSpec = DEFAULT_SPEC) -> DataFrame:
    """income, core_income (less incoming transfers) and op_surplus per city and month."""
    transfers = snake(spec.transfer_label)
    return fiscal.select(
        "city", "rep_period",
        F.col("total_revenues").alias("income"),
        (F.col("total_revenues") - F.coalesce(F.col(transfers), F.lit(0.0))).alias("core_income"),
        F.col("current_surplus").alias("op_surplus"),
    )
