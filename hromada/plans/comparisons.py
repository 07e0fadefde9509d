"""Comparison reports over the fiscal indicators: year on year, overlays,
annual results, rankings, projections and the surplus waterfall."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hromada.functions.labels import grouped_integer
from hromada.functions.money import to_millions
from hromada.operators import compare as cmp
from hromada.operators import statement as st
from hromada.operators.classify import snake
from hromada.operators.level_breaks import level_breaks, monthly_amounts
from hromada.operators.peer_groups import peer_groups
from hromada.operators.statement import UNCLASSIFIED
from hromada.operators.waterfall import surplus_waterfall as build_waterfall
from hromada.operators.waterfall import with_step_notes
from hromada.plans.tables import Tables
from hromada.session import checkpoint_root, stored


def _fiscal(spark: SparkSession, base_dir: str, reused: bool = False,
            years: tuple[int, ...] | None = None, current_dir: str | None = None) -> DataFrame:
    """The fiscal table; ``reused`` materialises it once through a checkpoint.

    Reports that read the table several times (the waterfall reads it three
    times with different filters, which defeats exchange reuse) would
    otherwise rerun the whole ledger computation once per use. The table is one
    row per community and month, so the checkpoint is small.
    """
    fiscal = Tables(spark, base_dir, current_dir).fiscal(years=years).drop("fund_typ")
    if reused:
        checkpoint_root(spark)
        return fiscal.checkpoint()
    return fiscal


def _reported(spark: SparkSession, base_dir: str, current_dir: str | None) -> DataFrame:
    """The community-months with a statement, stored because reports read them twice."""
    return stored(Tables(spark, base_dir, current_dir).reported_months(), "reported-months")


def _panel(spark: SparkSession, base_dir: str, years: tuple[int, ...] | None = None,
           current_dir: str | None = None) -> DataFrame:
    return st.indicator_panel(_fiscal(spark, base_dir, years=years, current_dir=current_dir))


def yoy_change(spark: SparkSession, base_dir: str, indicator: str = "income",
               year: int = 2024, base_year: int = 2021, current_dir: str | None = None) -> DataFrame:
    """Latest month of ``year`` against the same month of ``base_year``, per community."""
    cmp.check_years(base_year, year)
    return cmp.yoy_change(_panel(spark, base_dir, (base_year, year), current_dir), indicator, year, base_year)


def year_pivot(spark: SparkSession, base_dir: str, indicator: str = "income",
               base_year: int = 2021, year: int = 2024, current_dir: str | None = None) -> DataFrame:
    """One indicator of two years side by side per community and month."""
    cmp.check_years(base_year, year)
    return cmp.year_pivot(_panel(spark, base_dir, (base_year, year), current_dir), indicator, base_year, year)


def cities_by_growth(spark: SparkSession, base_dir: str, current_dir: str | None = None) -> DataFrame:
    """Communities split by whether their year-on-year change is positive."""
    return cmp.cities_by_growth(yoy_change(spark, base_dir, current_dir=current_dir))


def change_ranking(spark: SparkSession, base_dir: str, current_dir: str | None = None) -> DataFrame:
    """Communities ordered from the largest fall to the largest rise."""
    return cmp.change_ranking(yoy_change(spark, base_dir, current_dir=current_dir))


def report_labels(spark: SparkSession, base_dir: str, current_dir: str | None = None) -> DataFrame:
    """Formatted labels of the year-on-year report."""
    return cmp.report_labels(yoy_change(spark, base_dir, current_dir=current_dir))


def seasonal_overlay(spark: SparkSession, base_dir: str, indicator: str = "total_revenues",
                     city: str | None = None, current_dir: str | None = None) -> DataFrame:
    """Every year's monthly series on one shared calendar."""
    return cmp.seasonal_overlay(_fiscal(spark, base_dir, current_dir=current_dir), indicator, city)


def latest_reported_month(spark: SparkSession, base_dir: str, current_dir: str | None = None) -> DataFrame:
    """Per year, the latest month reported and how many communities reached it."""
    return cmp.latest_reported_month(_reported(spark, base_dir, current_dir))


def annual_statement(spark: SparkSession, base_dir: str, current_dir: str | None = None) -> DataFrame:
    """Each community's indicators at its latest month of every year."""
    return cmp.annual_statement(_fiscal(spark, base_dir, current_dir=current_dir))


def revenue_rank(spark: SparkSession, base_dir: str, current_dir: str | None = None) -> DataFrame:
    """Communities ranked by total revenues within each year."""
    return cmp.revenue_rank(cmp.annual_statement(_fiscal(spark, base_dir, current_dir=current_dir)))


def category_yoy_change(spark: SparkSession, base_dir: str, year: int = 2024,
                        base_year: int = 2021, current_dir: str | None = None) -> DataFrame:
    """Year-on-year change of every coarse category at each community's latest month."""
    t = Tables(spark, base_dir, current_dir)
    labels = st.statement_labels(t.rules, 1)
    columns = [(lb, snake(lb)) for lb in labels] + [(UNCLASSIFIED, UNCLASSIFIED)]
    cmp.check_years(base_year, year)
    checkpoint_root(spark)
    # Read twice (selected and base year); one row per community and month.
    fiscal = t.fiscal(years=(base_year, year)).drop("fund_typ").checkpoint()
    return cmp.category_yoy_change(fiscal, columns, year, base_year)


def spending_benchmark(spark: SparkSession, base_dir: str, year: int = 2024,
                       current_dir: str | None = None) -> DataFrame:
    """How each community divides its spending, compared with all others."""
    t = Tables(spark, base_dir, current_dir)
    columns = [(label, snake(label)) for side, label in t.rules.labels(1) if side == "EXP"]
    fiscal = stored(t.fiscal(years=(year,)).drop("fund_typ"), "spending-fiscal")
    return cmp.spending_benchmark(fiscal, columns, year)


def year_end_projection(spark: SparkSession, base_dir: str, year: int = 2024,
                        current_dir: str | None = None) -> DataFrame:
    """Projected year-end revenues from the latest month and past seasonality."""
    return cmp.year_end_projection(_fiscal(spark, base_dir, reused=True, current_dir=current_dir), year)


def seasonal_profile(spark: SparkSession, base_dir: str, current_dir: str | None = None) -> DataFrame:
    """Typical share of the year's revenues booked by each month."""
    return cmp.seasonal_profile(_fiscal(spark, base_dir, current_dir=current_dir))


def reporting_gaps(spark: SparkSession, base_dir: str, current_dir: str | None = None) -> DataFrame:
    """Months missing inside each community's reporting span."""
    return cmp.reporting_gaps(_reported(spark, base_dir, current_dir))


def surplus_waterfall(spark: SparkSession, base_dir: str, base_year: int = 2021,
                      year: int = 2024, city: str | None = None, current_dir: str | None = None) -> DataFrame:
    """Eleven-step bridge of current surplus from ``base_year`` to ``year``."""
    cmp.check_years(base_year, year)
    fiscal = _fiscal(spark, base_dir, reused=True, years=(base_year, year), current_dir=current_dir)
    return build_waterfall(fiscal, base_year, year, city)


def waterfall_step_notes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Texts to show beside the bars of the surplus waterfall: the step's amount, the
    surplus after it, and both in one note."""
    steps = surplus_waterfall(spark, base_dir)
    return with_step_notes(steps).select(
        "city", "step", "key", grouped_integer(F.col("value")).alias("value_label"),
        grouped_integer(F.col("accu")).alias("total_label"), "note")


def revenue_index(spark: SparkSession, base_dir: str, current_dir: str | None = None) -> DataFrame:
    """National revenue growth over the communities that reported in both years, as an index."""
    return cmp.revenue_index(_fiscal(spark, base_dir, reused=True, current_dir=current_dir))


def spending_peer_groups(spark: SparkSession, base_dir: str, year: int = 2024, k: int = 5,
                         current_dir: str | None = None) -> DataFrame:
    """Communities grouped by how they divide their spending at their latest month of ``year``."""
    shares = spending_benchmark(spark, base_dir, year, current_dir).where("share is not null")
    labels = [label for side, label in Tables(spark, base_dir, current_dir).rules.labels(1) if side == "EXP"]
    described = shares.groupBy("city").agg(F.array(*[
        F.coalesce(F.max(F.when(F.col("label") == label, F.col("share"))), F.lit(0.0)) for label in labels]).alias("shares"))
    return peer_groups(stored(described, "spending-shares"), k)


def spending_level_breaks(spark: SparkSession, base_dir: str, current_dir: str | None = None) -> DataFrame:
    """Months in which a community's monthly spending on a category moved to a lasting new level."""
    t = Tables(spark, base_dir, current_dir)
    long = st.long_values(st.city_parts(st.label_parts(t.lines(), t.rules, 1), t.budget_codes))
    spent = long.where("categ = 'EXP'").select("city", "label", "rep_period", to_millions(F.col("amount")).alias("value"))
    return level_breaks(monthly_amounts(spent))
