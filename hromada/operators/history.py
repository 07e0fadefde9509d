"""How lines, codes and indicators changed over time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LINE = ["feed", "cod_budget", "rep_period", "fund_typ", "code"]


def line_versions(rows: DataFrame) -> DataFrame:
    """Every version of each line with the time it was valid.

    ``rows`` has the columns of ``LINE``, ``loaded_at`` and the amounts ``zat_amt``,
    ``plans_amt`` and ``fakt_amt``. A load that changes no amount starts no version.
    Rows are shuffled once, by line; every later step keeps that partitioning.
    """
    amounts = F.struct("fakt_amt", "zat_amt", "plans_amt")
    loads = rows.repartition(*LINE).groupBy(*LINE, "loaded_at").agg(F.max(amounts).alias("amounts"))
    by_load = Window.partitionBy(*LINE).orderBy("loaded_at")
    changed = F.row_number().over(by_load).eqNullSafe(1) | ~F.lag("amounts").over(by_load).eqNullSafe(
        F.col("amounts"))
    return loads.withColumn("changed", changed).where("changed").select(
        *LINE, F.row_number().over(by_load).alias("version"),
        "amounts.zat_amt", "amounts.plans_amt", "amounts.fakt_amt",
        F.col("loaded_at").alias("valid_from"), F.lead("loaded_at").over(by_load).alias("valid_to"))


def first_amount() -> Column:
    """Aggregate: the first load of a line and, as ``less``, its amount with the sign changed.
    The largest amount wins among rows of one load, NULL last."""
    return F.min(F.struct("loaded_at", F.col("fakt_amt").isNull().alias("none"), (-F.col("fakt_amt")).alias("less")))


def latest_amount() -> Column:
    """Aggregate: the last load of a line and its amount, the largest of one load."""
    return F.max(F.struct("loaded_at", "fakt_amt"))


def first_and_latest(rows: DataFrame) -> DataFrame:
    """Two rows per line, with the amount it was first published with and the current
    one; ``fund_typ`` is ``first`` or ``latest`` there, so that statements by fund keep
    the two apart. ``rows`` has ``side``, the line columns, ``fakt_amt`` and ``loaded_at``.
    """
    line = ["side", "cod_budget", "rep_period", "code"]
    both = rows.groupBy(*line).agg(first_amount().alias("first"), latest_amount().alias("latest"))
    return both.select(*line, F.inline(F.array(
        F.struct(F.lit("first").alias("fund_typ"), (-F.col("first.less")).cast("decimal(20,2)").alias("fakt_amt")),
        F.struct(F.lit("latest").alias("fund_typ"), F.col("latest.fakt_amt").alias("fakt_amt")))))


def restatements(fiscal: DataFrame) -> DataFrame:
    """First against latest indicators, from a fiscal table of ``first_and_latest`` lines."""
    def of(version: str, column: str) -> Column:
        return F.max(F.when(F.col("fund_typ") == version, F.col(column)))

    both = fiscal.groupBy("city", "rep_period").agg(
        of("first", "total_revenues").alias("first_revenues"), of("latest", "total_revenues").alias("latest_revenues"),
        of("first", "current_surplus").alias("first_surplus"), of("latest", "current_surplus").alias("latest_surplus"))
    return both.select(
        "city", "rep_period", "first_revenues", "latest_revenues",
        F.round(F.col("latest_revenues") - F.col("first_revenues"), 8).alias("revenues_change"),
        "first_surplus", "latest_surplus",
        F.round(F.col("latest_surplus") - F.col("first_surplus"), 8).alias("surplus_change"))


def code_history(reported: DataFrame) -> DataFrame:
    """The budget codes of each community by month, and what changed since its month before.

    ``reported`` has ``city``, ``rep_period`` and ``cod_budget``, in any number of copies.
    """
    months = reported.groupBy("city", "rep_period").agg(F.array_sort(F.collect_set("cod_budget")).alias("codes"))
    before = F.lag("codes").over(Window.partitionBy("city").orderBy("rep_period"))
    none = F.array().cast("array<string>")
    changes = months.withColumn("before", before).select(
        "city", "rep_period", "codes",
        F.when(F.col("before").isNull(), none).otherwise(F.array_except("codes", "before")).alias("added"),
        F.when(F.col("before").isNull(), none).otherwise(F.array_except("before", "codes")).alias("dropped"))
    return changes.withColumn("is_switch", (F.size("added") > 0) & (F.size("dropped") > 0))


def known_parts(rows: DataFrame, dates: list[date], label: Column) -> DataFrame:
    """What each load changed in the signed sums by label, by the first date it was known.

    ``rows`` has ``side``, ``cod_budget``, ``rep_period``, ``code``, ``fakt_amt`` and
    ``loaded_at``; ``dates`` ascend. A version of a line adds its amount at the first date
    after its load and takes it back at the first one after the next load. So the work grows
    with the versions, not with lines times dates. ``known`` is the date's place in the list.
    """
    line = ["side", "cod_budget", "rep_period", "code"]
    loads = rows.groupBy(*line, "loaded_at").agg(F.max("fakt_amt").alias("fakt_amt"))
    after = F.lead("loaded_at").over(Window.partitionBy(*line).orderBy("loaded_at"))
    starts = F.array(*[F.lit(d).cast("timestamp") for d in dates])

    def place(time: Column) -> Column:
        return F.size(F.filter(starts, lambda d: d <= time))

    spans = loads.withColumn("after", after).withColumn("first", place(F.col("loaded_at"))).withColumn(
        "last", F.when(F.col("after").isNull(), len(dates)).otherwise(place(F.col("after")))).where("first < last")
    signed = F.when(F.col("side") == "EXP", -F.col("fakt_amt")).otherwise(F.col("fakt_amt"))
    steps = F.array(F.struct(F.col("first").alias("known"), F.lit(1).alias("sign")),
                    F.struct(F.col("last").alias("known"), F.lit(-1).alias("sign")))
    changes = spans.select("cod_budget", "rep_period", label.alias("label"), signed.alias("signed"), F.inline(steps))
    return changes.where(F.col("known") < len(dates)).groupBy("cod_budget", "rep_period", "label", "known").agg(
        F.sum(F.when(F.col("sign") > 0, F.col("signed")).otherwise(-F.col("signed"))).alias("amt"),
        F.sum("sign").alias("n"), F.sum(F.when(F.col("signed").isNotNull(), F.col("sign"))).alias("n_amt"))


def sums_at_dates(parts_with_city: DataFrame, dates: list[date]) -> DataFrame:
    """The sums by label at every date, from what changed: ``known_parts`` with a community.

    ``fund_typ`` is the date as text there, so that statements by fund keep them apart.
    """
    key = ["city", "rep_period", "label"]
    changed = parts_with_city.groupBy(*key, "known").agg(*[F.sum(c).alias(c) for c in ("amt", "n", "n_amt")])
    so_far = Window.partitionBy(*key).orderBy("known")
    totals = changed.select(*key, "known", F.lead("known", 1, len(dates)).over(so_far).alias("next"), *[
        F.sum(c).over(so_far).alias(c) for c in ("amt", "n", "n_amt")]).where("n > 0")
    names = F.array(*[F.lit(d.isoformat()) for d in dates])
    # All-NULL sums have no amount yet; their counts tell that they are missing.
    return totals.select(*key, F.explode(F.slice(names, F.col("known") + 1, F.col("next") - F.col("known"))).alias("fund_typ"),
                         "amt", "n", F.coalesce("n_amt", F.lit(0)).alias("n_amt"))
