"""Data-quality reports over the raw feeds and lookups.

The raw feeds carry copies, re-published budget-months, late loads, mangled
periods, unknown budget codes, stale percentages and inconsistent fund totals.
These operators measure each kind of dirt. Every one aggregates map-side first
(per budget-month or per line), so the shuffles carry summaries, not rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hromada.functions.periods import parse_period, trimmed
from hromada.operators.cities import attach_city
from hromada.operators.dims import bounded_broadcast
from hromada.operators.history import first_amount, latest_amount
from hromada.operators.ingest import valid_rows
from hromada.sources.feeds import Feed


def duplicate_line_report(raw: DataFrame, feed: Feed) -> DataFrame:
    """Copies, invalid periods, superseded versions and current lines of one feed.

    Grouping by every column (NULLs equal) gives the distinct rows with their
    multiplicity in one pass; a window over them, partitioned by line, marks
    the valid versions older than their line's latest load and one row per
    line. A single aggregation then sums everything.
    """
    # Dealt out once: the count of copies and the window both keep to these keys.
    parsed = raw.repartition("cod_budget", "fund_typ", feed.code).withColumn(
        "_period", parse_period(F.col("rep_period")))
    distinct_rows = parsed.groupBy(*raw.columns, "_period").agg(F.count(F.lit(1)).alias("_copies"))
    line = Window.partitionBy("cod_budget", "_period", "fund_typ", feed.code)
    valid = F.col("_period").isNotNull()
    marked = distinct_rows.withColumns({
        "_latest": F.max("loaded_at").over(line),
        "_n": F.row_number().over(line.orderBy(F.col("loaded_at").desc())),
    })
    totals = marked.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.coalesce(F.sum(F.when(~valid, F.col("_copies"))), F.lit(0)).cast("long").alias("n_invalid_period"),
        F.count(F.when(valid & (F.col("loaded_at") < F.col("_latest")), 1)).alias("n_superseded"),
        F.count(F.when(valid & (F.col("_n") == 1), 1)).alias("n_current"),
    )
    return totals.select(
        F.lit(feed.table).alias("feed"), "n_rows", (F.col("n_rows") - F.col("n_distinct")).alias("n_copies"),
        "n_invalid_period", "n_superseded", "n_current",
    )


def unmatched_budget_codes(raw: DataFrame, budget_codes: DataFrame, feed: Feed) -> DataFrame:
    """Budget codes of a feed that the lookup does not know (exact text)."""
    per_code = raw.groupBy("cod_budget").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(parse_period(F.col("rep_period"))).alias("first_period"),
        F.max(parse_period(F.col("rep_period"))).alias("last_period"),
    )
    known = bounded_broadcast(budget_codes.select("cod_budget").distinct())
    return per_code.join(known, "cod_budget", "left_anti").select(
        F.lit(feed.table).alias("feed"), "cod_budget", "n_rows", "first_period", "last_period")


def normalized_name(name: Column) -> Column:
    """Trimmed, inner white space collapsed to one space, lower case (Unicode)."""
    return F.lower(F.regexp_replace(trimmed(name), r"(?U)\s+", " "))


def code_name_variants(raw: DataFrame, feed: Feed) -> DataFrame:
    """Codes published under two or more names, and whether they differ beyond
    case and spacing."""
    names = (
        raw.where(F.col(feed.code).isNotNull() & F.col(feed.name).isNotNull())
        .select(F.col(feed.code).alias("code"), F.col(feed.name).alias("name"))
        .distinct()
    )
    return (
        names.groupBy("code").agg(
            F.count(F.lit(1)).alias("n_raw"),
            F.countDistinct(normalized_name(F.col("name"))).alias("n_normalized"),
            F.sort_array(F.collect_list("name")).alias("names"),
        )
        .where(F.col("n_raw") >= 2)
        .select(F.lit(feed.table).alias("feed"), "code", "n_raw", "n_normalized", "names")
    )


def done_pct_check(current: DataFrame, feed: Feed, tolerance: float = 0.01) -> DataFrame:
    """Current lines whose published execution percent disagrees with their amounts."""
    recomputed = F.lit(100.0) * F.col("fakt_amt").cast("double") / F.col("zat_amt").cast("double")
    return (
        current.where(
            F.col("done_corr_year_pct").isNotNull() & F.col("zat_amt").isNotNull()
            & F.col("fakt_amt").isNotNull() & (F.col("zat_amt") != 0)
        )
        .select(
            F.lit(feed.table).alias("feed"), "cod_budget", "rep_period", "fund_typ",
            F.col(feed.code).alias("code"),
            F.col("done_corr_year_pct").alias("reported"),
            recomputed.alias("recomputed"),
        )
        .where(F.abs(F.col("reported") - F.col("recomputed")) > tolerance)
    )


def fund_consistency_check(lines: DataFrame) -> DataFrame:
    """Lines whose all-funds ('T') amount differs from general ('C') plus special ('S').

    ``lines`` are current ledger lines (side, cod_budget, rep_period, fund_typ,
    code, fakt_amt); each fund has at most one current row per line.
    """
    fund = F.col("fund_typ")
    amt = F.col("fakt_amt")
    g = lines.groupBy("side", "cod_budget", "rep_period", "code").agg(
        F.max(F.when(fund == "T", amt)).alias("t_amt"),
        F.max(F.when(fund == "C", amt)).alias("c_amt"),
        F.max(F.when(fund == "S", amt)).alias("s_amt"),
        F.count(F.when(fund == "S", 1)).alias("n_s"),
    )
    ok = (
        F.col("t_amt").isNotNull() & F.col("c_amt").isNotNull()
        & ((F.col("n_s") == 0) | F.col("s_amt").isNotNull())
    )
    parts = (F.col("c_amt") + F.coalesce(F.col("s_amt"), F.lit(0))).cast("decimal(38,2)")
    return (
        g.where(ok)
        .select("side", "cod_budget", "rep_period", "code",
                F.col("t_amt").cast("decimal(38,2)").alias("t_amt"), parts.alias("parts_amt"))
        .where(F.col("t_amt") != F.col("parts_amt"))
        .withColumn("diff", (F.col("t_amt") - F.col("parts_amt")).cast("decimal(38,2)"))
    )


def late_load_report(valid: DataFrame, feed: Feed, late_after_days: int = 45) -> DataFrame:
    """How long after each month's close every budget-month was first loaded."""
    g = valid.groupBy("cod_budget", "rep_period").agg(
        F.min("loaded_at").alias("first_loaded_at"),
        F.countDistinct("loaded_at").alias("n_loads"),
    )
    close = F.to_timestamp(F.add_months(F.col("rep_period"), 1))
    micros = F.unix_micros(F.col("first_loaded_at")) - F.unix_micros(close)
    lag = F.floor(micros / F.lit(86_400_000_000)).cast("int")
    return g.select(
        F.lit(feed.table).alias("feed"), "cod_budget", "rep_period", "first_loaded_at",
        lag.alias("lag_days"), (lag > late_after_days).alias("is_late"), "n_loads",
    )


def revision_summary(valid: DataFrame, feed: Feed) -> DataFrame:
    """Budget-months loaded more than once: loads and lines whose amount changed.

    A line's earliest-loaded amount is compared (NULL-safe) with its current
    amount. One aggregation per line finds both, combined before the shuffle; a
    NULL code is one line like any other.
    """
    loads = valid.groupBy("cod_budget", "rep_period").agg(
        F.countDistinct("loaded_at").alias("n_loads"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    ).where(F.col("n_loads") >= 2)
    per_line = valid.groupBy(*feed.line_key).agg(first_amount().alias("first"), latest_amount().alias("latest")).select(
        "cod_budget", "rep_period", (-F.col("first.less")).alias("first_amt"), F.col("latest.fakt_amt").alias("fakt_amt"))
    changed = per_line.groupBy("cod_budget", "rep_period").agg(
        F.count(F.when(~F.col("first_amt").eqNullSafe(F.col("fakt_amt")), 1)).alias("n_changed"))
    return loads.join(changed, ["cod_budget", "rep_period"], "left").select(
        F.lit(feed.table).alias("feed"), "cod_budget", "rep_period", "n_loads",
        "first_loaded_at", "last_loaded_at",
        F.coalesce("n_changed", F.lit(0)).cast("long").alias("n_changed"),
    )


def reporting_coverage(current: DataFrame, budget_codes: DataFrame, feed: Feed) -> DataFrame:
    """Budgets, communities and lines per feed and month."""
    per_budget = current.groupBy("rep_period", "cod_budget").agg(F.count(F.lit(1)).alias("n"))
    with_city = attach_city(per_budget, budget_codes, how="left")
    return with_city.groupBy("rep_period").agg(
        F.count(F.lit(1)).alias("n_budgets"),
        F.countDistinct("city").alias("n_cities"),
        F.sum("n").alias("n_rows"),
    ).select(F.lit(feed.table).alias("feed"), "rep_period", "n_budgets", "n_cities", "n_rows")


def approx_reporting_budgets(current: DataFrame, feed: Feed, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct budgets per feed and month."""
    return current.groupBy("rep_period").agg(
        F.approx_count_distinct("cod_budget", rsd).cast("double").alias("approx_budgets")
    ).select(F.lit(feed.table).alias("feed"), "rep_period", "approx_budgets")


def feed_presence(raw: DataFrame, feed: Feed) -> DataFrame:
    """Distinct (cod_budget, rep_period) with a valid period in one feed."""
    return (
        valid_rows(raw, feed).select("cod_budget", "rep_period").distinct()
        .withColumn("feed", F.lit(feed.table))
    )


def budget_month_completeness(presence: DataFrame, tables: dict[str, str]) -> DataFrame:
    """Which feeds arrived per budget and month; ``tables`` maps output flag to feed table."""
    flags = {
        flag: F.max(F.when(F.col("feed") == table, F.lit(True)).otherwise(F.lit(False))).alias(flag)
        for flag, table in tables.items()
    }
    g = presence.groupBy("cod_budget", "rep_period").agg(*flags.values())
    n = sum((F.col(f).cast("int") for f in tables), F.lit(0))
    return g.withColumn("n_feeds", n.cast("int"))


def unclassified_codes(labelled: DataFrame, levels=(1, 2)) -> DataFrame:
    """Codes without a label per level, with their line count and 'T' amount.

    Both levels come from one pass over the labelled lines: each line is
    expanded into one row per level at which it has no label.
    """
    per_level = F.array(*[
        F.struct(F.lit(lv).cast("int").alias("level"), F.col(f"label_l{lv}").alias("label"))
        for lv in levels
    ])
    rows = labelled.select("side", "code", "fund_typ", "fakt_amt", F.inline(per_level)).where(
        F.col("label").isNull())
    return rows.groupBy("level", "side", "code").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.when(F.col("fund_typ") == "T", F.col("fakt_amt"))).cast("decimal(38,2)").alias("t_amount"),
    )


def approx_amount_quantiles(labelled: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact line counts and approximate quantiles of amounts per side and label."""
    rows = labelled.where(
        (F.col("fund_typ") == "T") & F.col("fakt_amt").isNotNull() & F.col("label_l1").isNotNull()
    )
    q = F.percentile_approx(F.col("fakt_amt").cast("double"), [0.5, 0.9, 0.99], accuracy)
    g = rows.groupBy("side", F.col("label_l1").alias("label")).agg(
        F.count(F.lit(1)).alias("n_lines"), q.alias("_q"))
    return g.select("side", "label", "n_lines",
                    F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def late_rows(loads: DataFrame) -> DataFrame:
    """Rows that arrived after a later month of the same budget was loaded.

    ``loads``: feed, cod_budget, rep_period, loaded_at, n (rows of that load).
    A row is late when its budget has a row of a later period with a strictly
    earlier ``loaded_at``, i.e. when its ``loaded_at`` exceeds the earliest
    load of any later period. The window runs per budget over its loads.
    """
    # Days before the epoch: later periods come first, and the frame ends before the row's own.
    later = Window.partitionBy("feed", "cod_budget").orderBy(-F.unix_date("rep_period")).rangeBetween(
        Window.unboundedPreceding, -1)
    return (
        loads.withColumn("_later_min", F.min("loaded_at").over(later))
        .where(F.col("loaded_at") > F.col("_later_min"))
        .groupBy("feed", "cod_budget", "rep_period")
        .agg(F.sum("n").cast("long").alias("n_late_rows"), F.min("loaded_at").alias("first_late_at"))
    )
