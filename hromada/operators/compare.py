"""Comparisons over the monthly indicator tables: year on year, seasonal
overlays, annual results, rankings and projections.

Inputs are the per-community monthly tables (fiscal indicators or the
indicator panel): one row per community and month, already aggregated, so
every window here is partitioned by community and holds at most a few hundred
rows. Amounts are year to date, so a year is compared at one month and months
are never added up.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hromada.functions import labels as lbl
from hromada.functions.periods import month_name, overlay_date, period_label
from hromada.operators.ordering import number_rows
from hromada.session import stored

FISCAL_INDICATORS = ("total_revenues", "current_surplus")


def check_years(base_year: int, year: int) -> None:
    if not base_year < year:
        raise ValueError(f"base_year ({base_year}) must be earlier than year ({year})")


def with_year_month(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "year": F.year("rep_period").cast("int"),
        "month": F.month("rep_period").cast("int"),
    })


def latest_in_year(df: DataFrame, year: int) -> DataFrame:
    """Rows of ``year`` at each community's own latest month of that year."""
    w = Window.partitionBy("city")
    y = with_year_month(df).where(F.col("year") == year)
    return (
        y.withColumn("_last", F.max("month").over(w))
        .where(F.col("month") == F.col("_last"))
        .drop("_last")
    )


def year_pivot(panel: DataFrame, indicator: str = "income", base_year: int = 2021,
               year: int = 2024) -> DataFrame:
    """base and current side by side per community and month number."""
    check_years(base_year, year)
    if indicator not in panel.columns:
        raise ValueError(f"unknown indicator {indicator!r}")
    ym = with_year_month(panel).where(F.col("year").isin(base_year, year))
    return ym.groupBy("city", "month").agg(
        F.max(F.when(F.col("year") == base_year, F.col(indicator))).alias("base"),
        F.max(F.when(F.col("year") == year, F.col(indicator))).alias("current"),
    )


def yoy_change(panel: DataFrame, indicator: str = "income", year: int = 2024,
               base_year: int = 2021) -> DataFrame:
    """Each community's latest month of ``year`` against that month of ``base_year``."""
    check_years(base_year, year)
    if indicator not in panel.columns:
        raise ValueError(f"unknown indicator {indicator!r}")
    ym = with_year_month(panel).where(F.col("year").isin(base_year, year))
    pairs = ym.groupBy("city", "month").agg(
        F.max(F.when(F.col("year") == base_year, F.col(indicator))).alias("base"),
        F.max(F.when(F.col("year") == year, F.col(indicator))).alias("current"),
        F.max(F.when(F.col("year") == year, F.lit(True))).alias("_has_current"),
    )
    w = Window.partitionBy("city")
    latest = (
        pairs.where(F.col("_has_current"))
        .withColumn("_last", F.max("month").over(w))
        .where(F.col("month") == F.col("_last"))
    )
    pct = F.when(F.col("base") != 0, (F.col("current") - F.col("base")) / F.col("base"))
    return latest.select(
        "city", "month", "base", "current",
        pct.alias("pct_change"),
        F.coalesce(pct > 0, F.lit(False)).alias("is_growth"),
        period_label(F.col("month"), F.lit(year)).alias("label"),
    )


def cities_by_growth(change: DataFrame) -> DataFrame:
    """Growing and not-growing communities, each group's members listed."""
    return change.groupBy("is_growth").agg(
        F.count(F.lit(1)).alias("n_cities"),
        F.sort_array(F.collect_list("city")).alias("cities"),
    )


def change_ranking(change: DataFrame) -> DataFrame:
    """Communities from largest fall to largest rise (NULL changes last)."""
    order = [F.col("pct_change").asc_nulls_last(), "city"]
    return number_rows(change.select("city", "pct_change"), order, "rank").withColumn("rank", F.col("rank").cast("int"))


def report_labels(change: DataFrame) -> DataFrame:
    return change.select(
        "city",
        lbl.signed_percent(F.col("pct_change")).alias("pct_label"),
        lbl.grouped_integer(F.col("current")).alias("current_label"),
        lbl.si_short(F.col("current")).alias("current_si"),
    )


def seasonal_overlay(fiscal: DataFrame, indicator: str = "total_revenues",
                     city: str | None = None, anchor_year: int = 2021) -> DataFrame:
    """Each year's series on one shared calendar, each year's last point marked."""
    if indicator not in FISCAL_INDICATORS:
        raise ValueError(f"indicator must be one of {FISCAL_INDICATORS}")
    df = fiscal if city is None else fiscal.where(F.col("city") == city)
    w = Window.partitionBy("city", "year")
    period = F.col("rep_period")
    return (
        df.select("city", "rep_period", F.year("rep_period").cast("int").alias("year"),
                  F.col(indicator).alias("value"))
        .select(
            "city", "rep_period", "year",
            overlay_date(period, anchor_year).alias("overlay_date"),
            month_name(period).alias("month_name"),
            "value",
            (period == F.max("rep_period").over(w)).alias("is_last"),
        )
    )


def latest_reported_month(fiscal: DataFrame) -> DataFrame:
    """Per year: the latest month any community reported and who reached it."""
    ym = with_year_month(fiscal).select("city", "year", "month").distinct()
    per_year = ym.groupBy("year").agg(
        F.max("month").alias("month"),
        F.countDistinct("city").alias("n_cities_year"),
    )
    per_month = ym.groupBy("year", "month").agg(F.count(F.lit(1)).alias("n_cities"))
    return per_year.join(per_month, ["year", "month"]).select(
        "year", "month", "n_cities", "n_cities_year")


def annual_statement(fiscal: DataFrame) -> DataFrame:
    """Each community's result at its latest reported month of every year."""
    w = Window.partitionBy("city", "year")
    return (
        with_year_month(fiscal)
        .withColumn("_last", F.max("month").over(w))
        .where(F.col("month") == F.col("_last"))
        .select("city", "year", "month", "total_revenues", "current_surplus")
    )


def revenue_rank(annual: DataFrame) -> DataFrame:
    """Rank per year by total revenues, ties sharing a rank."""
    ranked = number_rows(annual.select("year", "city", "total_revenues"), [F.col("total_revenues").desc()],
                         "rank", within=("year",), ties=True)
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def yearly_changes(panel: DataFrame, indicators: tuple[str, ...], years: tuple[int, ...],
                   base_year: int) -> DataFrame:
    """For each indicator, year and community: the value at the community's latest
    month with one, against the same month of ``base_year``. The panel is read once."""
    values = F.inline(F.array(*[F.struct(F.lit(i).alias("indicator"), F.col(i).alias("value")) for i in indicators]))
    long = with_year_month(panel).select("city", "year", "month", values).where("value is not null")
    point = F.struct("month", "value")
    found = long.groupBy("indicator", "city").agg(
        F.collect_list(F.when(F.col("year") == base_year, point)).alias("base"),  # at most 12 months
        F.array(*[F.struct(F.lit(y).alias("year"), F.max(F.when(F.col("year") == y, point)).alias("last"))
                  for y in years]).alias("years"))
    rows = found.select("indicator", "city", "base", F.inline("years")).where("last is not null")
    base = F.array_max(F.filter("base", lambda b: b["month"] == F.col("last.month")))["value"]
    rows = rows.select("indicator", "year", "city", "last.month", base.alias("base"), F.col("last.value").alias("current"))
    pct = F.when(F.col("base") != 0, (F.col("current") - F.col("base")) / F.col("base"))
    return rows.select("*", pct.alias("pct_change"), F.coalesce(pct > 0, F.lit(False)).alias("is_growth"))


def spending_benchmark(fiscal: DataFrame, columns: list[tuple[str, str]], year: int = 2024) -> DataFrame:
    """How each community divides its spending at its latest month of ``year``, next to
    the median share of each category and the part of communities with a lower one.

    ``columns`` pairs each expense label with its statement column.
    """
    spent = reduce(Column.__add__, [F.coalesce(F.col(c), F.lit(0.0)) for _, c in columns])
    values = F.inline(F.array(*[F.struct(F.lit(lb).alias("label"), F.col(c).alias("value")) for lb, c in columns]))
    rows = latest_in_year(fiscal, year).withColumn("spent", spent).select("city", "month", "spent", values).select(
        "city", "month", "label", "value", F.when(F.col("spent") != 0, F.col("value") / F.col("spent")).alias("share"))
    # Ascending with NULL last, so ranks count the lower shares only.
    ranked = number_rows(rows, [F.col("share").asc_nulls_last()], "rank", within=("label",), ties=True)
    # The share at a position is the largest one with a rank up to it.
    middle = [F.max(F.when(F.col("rank") <= F.floor((F.col("n") + i) / 2), F.col("share"))) for i in (1, 2)]
    ranked = stored(ranked, "ranked-shares")
    counted = ranked.groupBy("label").agg(F.count("share").alias("n"))
    usual = ranked.join(counted, "label").groupBy("label", "n").agg(((middle[0] + middle[1]) / 2).alias("median_share"))
    below = F.when(F.col("share").isNotNull(), (F.col("rank") - 1) / F.col("n"))
    return ranked.join(usual, "label").select(
        "city", "month", "label", "value", "share", "median_share", below.alias("pct_below"))


def category_yoy_change(fiscal: DataFrame, columns: list[tuple[str, str]],
                        year: int = 2024, base_year: int = 2021) -> DataFrame:
    """Per community and category: value at the latest month of ``year``
    against the same month of ``base_year``.

    ``columns`` pairs each output label with its statement column.
    """
    check_years(base_year, year)
    cur = latest_in_year(fiscal, year)
    base = with_year_month(fiscal).where(F.col("year") == base_year).select(
        "city", "month", F.lit(True).alias("_has_base"),
        *[F.col(c).alias(f"b__{c}") for _, c in columns])
    both = cur.join(base, ["city", "month"], "left")
    items = F.array(*[
        F.struct(F.lit(label).alias("label"), F.col(c).alias("current"), F.col(f"b__{c}").alias("base"))
        for label, c in columns
    ])
    rows = both.select("city", "month", "_has_base", F.inline(items))
    has_base = F.col("_has_base").isNotNull()
    delta = F.when(has_base, F.coalesce("current", F.lit(0.0)) - F.coalesce("base", F.lit(0.0)))
    pct = F.when(F.col("base") != 0, (F.col("current") - F.col("base")) / F.col("base"))
    return rows.select("city", "month", "label", "base", "current",
                       delta.alias("delta"), pct.alias("pct_change"))


def year_end_projection(fiscal: DataFrame, year: int = 2024) -> DataFrame:
    """Year-end revenues from the latest month and the earlier years' ratio of
    month-12 revenues to revenues at that month."""
    ym = with_year_month(fiscal).select("city", "year", "month", "total_revenues")
    latest = (
        latest_in_year(fiscal, year)
        .where(F.col("month") < 12)
        .select("city", "month", F.col("total_revenues").alias("ytd_revenues"))
    )
    hist = ym.where(F.col("year") < year)
    at_m = hist.join(latest.select("city", F.col("month").alias("m")), "city").where(
        F.col("month") == F.col("m")).select("city", "year", F.col("total_revenues").alias("tr_m"))
    at_12 = hist.where(F.col("month") == 12).select("city", "year", F.col("total_revenues").alias("tr_12"))
    ratios = (
        at_m.join(at_12, ["city", "year"])
        .where(F.col("tr_m") != 0)
        .groupBy("city")
        .agg(F.avg(F.col("tr_12") / F.col("tr_m")).alias("seasonal_ratio"),
             F.count(F.lit(1)).alias("n_years"))
    )
    return latest.join(ratios, "city", "left").select(
        "city", "month", "ytd_revenues",
        F.coalesce("n_years", F.lit(0)).cast("long").alias("n_years"),
        "seasonal_ratio",
        (F.col("ytd_revenues") * F.col("seasonal_ratio")).alias("projected"),
    )


def seasonal_profile(fiscal: DataFrame) -> DataFrame:
    """Mean share of the year's revenues booked by each month, complete years only."""
    w = Window.partitionBy("city", "year")
    ym = with_year_month(fiscal).select("city", "year", "month", "total_revenues")
    flagged = ym.withColumns({
        "_n_months": F.count(F.lit(1)).over(w),
        "_tr12": F.max(F.when(F.col("month") == 12, F.col("total_revenues"))).over(w),
    })
    complete = flagged.where((F.col("_n_months") == 12) & (F.col("_tr12") != 0))
    return complete.groupBy("city", "month").agg(
        F.avg(F.col("total_revenues") / F.col("_tr12")).alias("share"),
        F.count(F.lit(1)).alias("n_years"),
    )


def reporting_gaps(fiscal: DataFrame) -> DataFrame:
    """Months with no row strictly inside each community's reporting span."""
    spans = fiscal.groupBy("city").agg(F.min("rep_period").alias("lo"), F.max("rep_period").alias("hi"))
    months = spans.select(
        "city",
        F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("rep_period"),
    )
    present = fiscal.select("city", "rep_period")
    return months.join(present, ["city", "rep_period"], "left_anti")



def revenue_index(fiscal: DataFrame, base_year: int = 2021) -> DataFrame:
    """National revenues on a like-for-like basis, 100 in every month of ``base_year``.

    Each month is compared with the same month a year before, over the communities with
    a row in both, and the yearly growth is chained. A month without growth, or without
    the month a year before, breaks the chain. The window holds one row per year.
    """
    now = fiscal.select("city", "rep_period", F.col("total_revenues").alias("now"))
    before = fiscal.select("city", F.add_months("rep_period", 12).alias("rep_period"), F.col("total_revenues").alias("before"))
    both = F.col("before").isNotNull()
    months = now.join(before, ["city", "rep_period"], "left").groupBy("rep_period").agg(
        F.count_if(both).alias("n_cities"), F.sum(F.when(both, F.col("now"))).alias("now"), F.sum("before").alias("before")
    ).where(F.year("rep_period") >= base_year)
    year = F.year("rep_period")
    grown = months.withColumn("growth", F.when(F.col("before") != 0, F.col("now") / F.col("before") - 1))
    later = year > base_year
    so_far = Window.partitionBy(F.month("rep_period")).orderBy("rep_period")
    unbroken = F.count_if(~later | F.col("growth").isNotNull()).over(so_far) == year - base_year + 1
    chained = F.product(F.when(later, 1 + F.col("growth")).otherwise(F.lit(1.0))).over(so_far)
    return grown.select("rep_period", "n_cities", "growth", F.when(unbroken, 100 * chained).alias("revenue_index"))
