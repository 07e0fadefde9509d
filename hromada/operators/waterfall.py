"""Surplus waterfall: an eleven-step bridge from a base year's current surplus
to a later year's, category by category.

Steps: 0 the opening surplus (base year), 1-9 the change of each operating
category, 10 the closing surplus. Both years are compared at one month M, the
latest month any community reported in the later year, so a community that has
not reported M yet has no bridge. ``accu`` is the running total the bars stand
on, ``prior`` where each bar starts.

The eleven steps of one community are built inside its row with array
functions and then exploded, so the bridge needs no window and no shuffle
beyond the join of the two years' rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hromada.operators.compare import check_years, with_year_month
from hromada.operators.classify import snake

# Operating categories in bridge order (steps 1 to 9).
BRIDGE_LABELS = [
    "Tax revenues", "Non-tax revenues", "Incoming transfers", "Staff costs",
    "Purchases of materials", "Other opex", "Utility payments", "Outgoing transfers",
    "Interest",
]

OPENING = "Current surplus \n"


def global_latest_month(fiscal: DataFrame, year: int) -> DataFrame:
    """One row: the latest month with any row in ``year`` over all communities."""
    return with_year_month(fiscal).where(F.col("year") == year).agg(F.max("month").alias("m"))


def surplus_waterfall(fiscal: DataFrame, base_year: int = 2021, year: int = 2024,
                      city: str | None = None, labels: list[str] = BRIDGE_LABELS) -> DataFrame:
    check_years(base_year, year)
    ym = with_year_month(fiscal)
    # A one-row table, so broadcasting it is bounded by construction.
    m = F.broadcast(global_latest_month(fiscal, year))
    cur = ym.where(F.col("year") == year).join(m, F.col("month") == F.col("m"))
    if city is not None:
        cur = cur.where(F.col("city") == city)
    base = ym.where(F.col("year") == base_year).select(
        "city", "month", F.lit(True).alias("_has_base"),
        F.col("current_surplus").alias("b__current_surplus"),
        *[F.col(snake(lb)).alias(f"b__{snake(lb)}") for lb in labels],
    )
    both = cur.join(base, ["city", "month"], "left")
    has_base = F.col("_has_base").isNotNull()

    def nz(c):
        return F.coalesce(F.col(c), F.lit(0.0))

    month_s = F.col("m").cast("string")
    open_key = F.concat(F.lit(OPENING), month_s, F.lit(f"m {base_year}"))
    close_key = F.concat(F.lit(OPENING), month_s, F.lit(f"m {year}"))
    keys = F.array(open_key, *[F.lit(lb) for lb in labels], close_key)
    values = F.array(
        F.col("b__current_surplus").cast("double"),
        *[F.when(has_base, nz(snake(lb)) - nz(f"b__{snake(lb)}")) for lb in labels],
        F.col("current_surplus").cast("double"),
    )
    last = len(labels) + 1  # index of the closing step
    staged = both.select("city", "rep_period", "year", keys.alias("_keys"), values.alias("_vals"))

    def running(n):
        # Sum of the non-null values among the first n steps, NULL if none.
        seen = F.filter(F.slice(F.col("_vals"), 1, n), lambda x: x.isNotNull())
        return F.when(F.size(seen) > 0, F.aggregate(seen, F.lit(0.0), lambda acc, x: acc + x))

    accus = F.array(*[running(n) for n in range(1, last + 1)], F.element_at("_vals", last + 1))
    staged = staged.withColumn("_accu", accus)
    steps = F.transform(
        F.sequence(F.lit(0), F.lit(last)),
        lambda i: F.struct(
            i.alias("step"),
            F.element_at("_keys", i + 1).alias("key"),
            F.element_at("_vals", i + 1).alias("value"),
            F.when(i < last, F.element_at("_keys", i + 2)).alias("next_key"),
            F.element_at("_accu", i + 1).alias("accu"),
            F.when((i == 0) | (i == last), F.lit(0.0))
            .otherwise(F.coalesce(F.element_at("_accu", i), F.lit(0.0))).alias("prior"),
            F.when((i == 0) | (i == last), F.lit("Total"))
            .when(F.element_at("_vals", i + 1) >= 0, F.lit("Increase"))
            .when(F.element_at("_vals", i + 1) < 0, F.lit("Decrease")).alias("kind"),
        ),
    )
    return staged.select("city", "rep_period", "year", F.inline(steps)).select(
        "city", "rep_period", "year", F.col("step").cast("int"), "key", "value",
        "next_key", "accu", "prior", "kind",
    )


def with_step_notes(steps: DataFrame) -> DataFrame:
    """Add ``note``, the three-line text shown for each bar of the bridge."""
    from hromada.functions.labels import step_note

    return steps.withColumn("note", step_note(F.col("key"), F.col("value"), F.col("accu")))
