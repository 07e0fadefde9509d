"""Statement reports: from raw ledgers to per-community monthly tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hromada.functions.money import safe_ratio, to_millions
from hromada.operators import statement as st
from hromada.operators.classify import classify_lines
from hromada.operators.ordering import number_rows, page_rows
from hromada.plans.tables import Tables

FISCAL_COLUMNS = [
    "city", "rep_period", "tax_revenues", "non_tax_revenues", "capital_revenues",
    "incoming_transfers", "staff_costs", "purchases_of_materials", "other_opex",
    "utility_payments", "capex", "interest", "outgoing_transfers", "unclassified",
    "total_revenues", "current_surplus",
]


def _fiscal(t: Tables) -> DataFrame:
    return t.fiscal().drop("fund_typ")


def budget_statement(spark: SparkSession, base_dir: str, current_dir: str | None = None) -> DataFrame:
    """Per community and month: signed millions per coarse category and unclassified."""
    t = Tables(spark, base_dir, current_dir)
    return _fiscal(t).select("city", "rep_period", *st.statement_columns(t.rules))


def fiscal_indicators(spark: SparkSession, base_dir: str, current_dir: str | None = None) -> DataFrame:
    """The budget statement plus total revenues and current surplus."""
    t = Tables(spark, base_dir, current_dir)
    return _fiscal(t).select("city", "rep_period", *st.statement_columns(t.rules),
                             "total_revenues", "current_surplus")


def indicator_panel(spark: SparkSession, base_dir: str, current_dir: str | None = None) -> DataFrame:
    """income, core_income and op_surplus per community and month."""
    return st.indicator_panel(_fiscal(Tables(spark, base_dir, current_dir)))


def statement_by_fund(spark: SparkSession, base_dir: str, current_dir: str | None = None) -> DataFrame:
    """Total revenues and current surplus separately for funds C, S and T."""
    t = Tables(spark, base_dir, current_dir)
    return t.fiscal(("C", "S", "T")).select(
        "city", "rep_period", "fund_typ", "total_revenues", "current_surplus")


def capital_balance(spark: SparkSession, base_dir: str, current_dir: str | None = None) -> DataFrame:
    """Capital revenues against capex (negative), which the surplus leaves out."""
    f = _fiscal(Tables(spark, base_dir, current_dir))
    return f.select(
        "city", "rep_period", "capital_revenues", "capex",
        (F.coalesce("capital_revenues", F.lit(0.0)) + F.coalesce("capex", F.lit(0.0)))
        .alias("capital_balance"),
    )


def transfer_dependency(spark: SparkSession, base_dir: str, current_dir: str | None = None) -> DataFrame:
    """Share of revenues from incoming transfers, and the own-revenue share."""
    f = _fiscal(Tables(spark, base_dir, current_dir))
    share = safe_ratio(F.coalesce(F.col("incoming_transfers"), F.lit(0.0)), F.col("total_revenues"))
    return f.select(
        "city", "rep_period",
        share.alias("transfer_share"),
        (F.lit(1.0) - share).alias("own_share"),
    )


def national_statement(spark: SparkSession, base_dir: str, current_dir: str | None = None) -> DataFrame:
    """Indicators of all communities summed per month."""
    f = _fiscal(Tables(spark, base_dir, current_dir))
    return f.groupBy("rep_period").agg(
        F.count(F.lit(1)).alias("n_cities"),
        F.sum("total_revenues").alias("total_revenues"),
        F.sum("current_surplus").alias("current_surplus"),
    )


def classify_ledger_lines(spark: SparkSession, base_dir: str, current_dir: str | None = None) -> DataFrame:
    """Every current income and expense line with its level-1 and level-2 label."""
    t = Tables(spark, base_dir, current_dir)
    return classify_lines(t.lines(), t.rules, (1, 2)).select(
        "side", "cod_budget", "rep_period", "fund_typ", "code", "fakt_amt", "label_l1", "label_l2")


def long_statement(spark: SparkSession, base_dir: str, current_dir: str | None = None) -> DataFrame:
    """One signed value per community, month and coarse category, with a position."""
    t = Tables(spark, base_dir, current_dir)
    parts = st.city_parts(st.label_parts(t.lines(), t.rules, 1), t.budget_codes)
    long = st.long_values(parts)
    ordered = long.select(
        "city", "rep_period", "label",
        t.rules.type_order_expr(F.col("label"), 1).alias("type_order"),
        to_millions(F.col("amount")).alias("value"),
    )
    return number_rows(ordered, ["city", "rep_period", F.col("type_order").asc_nulls_last()])


def statement_level2(spark: SparkSession, base_dir: str, current_dir: str | None = None) -> DataFrame:
    """Long statement over the fine (level-2) categories, signed millions."""
    t = Tables(spark, base_dir, current_dir)
    parts = st.city_parts(st.label_parts(t.lines(), t.rules, 2), t.budget_codes)
    long = st.long_values(parts)
    return long.select(
        "city", "rep_period", "categ", "label",
        t.rules.type_order_expr(F.col("label"), 2).alias("type_order"),
        to_millions(F.col("amount")).alias("value"),
    )


def city_list(spark: SparkSession, base_dir: str, current_dir: str | None = None) -> DataFrame:
    """Distinct communities of the statement, numbered in name order."""
    cities = Tables(spark, base_dir, current_dir).reported_months().select("city").distinct()
    return number_rows(cities, ["city"]).withColumn("position", F.col("position").cast("int"))


def statement_page(spark: SparkSession, base_dir: str, page: int = 0, size: int = 25,
                   current_dir: str | None = None) -> DataFrame:
    """One fixed-size page of the indicator table, ordered by city then month."""
    return page_rows(fiscal_indicators(spark, base_dir, current_dir), ["city", "rep_period"], page, size)
