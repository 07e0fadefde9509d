"""Data-quality and lookup reports over the raw feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hromada.operators import quality as q
from hromada.operators.classify import classify_lines, effective_ranges, rules_check
from hromada.operators.cities import code_registry, repair_codes
from hromada.plans.tables import Tables
from hromada.sources.feeds import FEEDS


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def duplicate_line_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copies, bad periods, superseded versions and current lines per feed."""
    t = Tables(spark, base_dir)
    return _union([q.duplicate_line_report(t.raw(n), f) for n, f in FEEDS.items()])


def unmatched_budget_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed budget codes unknown to the lookup, e.g. codes that lost a leading zero."""
    t = Tables(spark, base_dir)
    return _union([q.unmatched_budget_codes(t.raw(n), t.budget_codes, f) for n, f in FEEDS.items()])


def code_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes published under several names."""
    t = Tables(spark, base_dir)
    return _union([q.code_name_variants(t.raw(n), f) for n, f in FEEDS.items()])


def done_pct_check(spark: SparkSession, base_dir: str,
                   current_dir: str | None = None) -> DataFrame:
    """Current lines whose published execution percentage disagrees with the amounts."""
    t = Tables(spark, base_dir, current_dir)
    return _union([q.done_pct_check(t.current_unnamed(n), f) for n, f in FEEDS.items()])


def fund_consistency_check(spark: SparkSession, base_dir: str,
                           current_dir: str | None = None) -> DataFrame:
    """Lines whose all-funds total differs from general plus special fund."""
    return q.fund_consistency_check(Tables(spark, base_dir, current_dir).lines())


def late_load_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days from each month's close to the first load of every budget-month."""
    t = Tables(spark, base_dir)
    return _union([q.late_load_report(t.valid(n), f) for n, f in FEEDS.items()])


def revision_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Re-published income and expense budget-months and their changed lines."""
    t = Tables(spark, base_dir)
    return _union([q.revision_summary(t.valid(n), FEEDS[n]) for n in ("income_lines", "expense_lines")])


def reporting_coverage(spark: SparkSession, base_dir: str,
                       current_dir: str | None = None) -> DataFrame:
    """Budgets, communities and lines per feed and month."""
    t = Tables(spark, base_dir, current_dir)
    # Versions of a line count once, whatever their amounts, so the distinct keys will do.
    lines = {n: (t.current_unnamed(n) if current_dir else t.valid(n)).select(*f.line_key).distinct()
             for n, f in FEEDS.items()}
    return _union([q.reporting_coverage(lines[n], t.budget_codes, f) for n, f in FEEDS.items()])


def approx_reporting_budgets(spark: SparkSession, base_dir: str,
                             current_dir: str | None = None) -> DataFrame:
    """Approximate distinct reporting budgets per feed and month."""
    t = Tables(spark, base_dir, current_dir)
    # Copies and older versions don't change which budgets reported, so raw rows do.
    return _union([q.approx_reporting_budgets(t.current_unnamed(n) if current_dir else t.valid(n), f)
                   for n, f in FEEDS.items()])


def budget_month_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which of the four feeds arrived for each budget and month."""
    t = Tables(spark, base_dir)
    presence = _union([q.feed_presence(t.raw(n), f) for n, f in FEEDS.items()])
    flags = {"has_income": "income_lines", "has_expense": "expense_lines",
             "has_financing": "financing_lines", "has_credit": "credit_lines"}
    return q.budget_month_completeness(presence, flags)


def unclassified_codes(spark: SparkSession, base_dir: str,
                       current_dir: str | None = None) -> DataFrame:
    """Codes no range covers, per level and side, with their weight."""
    t = Tables(spark, base_dir, current_dir)
    labelled = classify_lines(t.lines(), t.rules, (1, 2))
    return q.unclassified_codes(labelled, (1, 2))


def approx_line_amount_quantiles(spark: SparkSession, base_dir: str,
                                 current_dir: str | None = None) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line amounts per category."""
    t = Tables(spark, base_dir, current_dir)
    return q.approx_amount_quantiles(classify_lines(t.lines(), t.rules, (1,)))


def category_rules_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order, overlaps and gaps of the classification rules."""
    return rules_check(Tables(spark, base_dir).code_ranges)


def effective_category_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Effective inclusive code ranges per label, with the report order of labels."""
    return effective_ranges(Tables(spark, base_dir).code_ranges)


def budget_code_registry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per community name: its budget codes, old and new forms, malformed codes."""
    return code_registry(Tables(spark, base_dir).budget_codes)



def attach_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw expense row with its community, by exact budget-code text."""
    from hromada.operators.cities import attach_city as attach

    t = Tables(spark, base_dir)
    rows = t.raw("expense_lines").select(
        "rep_period", "fund_typ", "cod_budget", "cod_cons_ek", "fakt_amt", "loaded_at")
    return attach(rows, t.budget_codes, how="left").select(
        "rep_period", "fund_typ", "cod_budget", "cod_cons_ek", "fakt_amt", "loaded_at", "city")


def budget_code_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """The known budget code that each unknown code of the feeds was meant to be."""
    t = Tables(spark, base_dir)
    counts = _union([t.raw(n).groupBy("cod_budget").agg(F.count(F.lit(1)).alias("n_rows")) for n in FEEDS])
    return repair_codes(counts.groupBy("cod_budget").agg(F.sum("n_rows").alias("n_rows")), t.budget_codes)
