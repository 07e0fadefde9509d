"""Release of the indicator table: only what passes basic checks is published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hromada.operators.cities import attach_city
from hromada.operators.statement import fiscal_from_lines
from hromada.plans.statements import FISCAL_COLUMNS
from hromada.plans.tables import Tables
from hromada.session import new_work_dir, stored


def held_back(fiscal: DataFrame, lines: DataFrame) -> DataFrame:
    """``fiscal`` with ``reasons``, what speaks against each community-month, and ``is_released``.

    ``lines`` are the ledger lines behind it, with ``city`` and ``label``. Reasons:
    an amount is missing, a side has no lines, revenues fell within the year though
    they are year to date, or a line belongs to no category.
    """
    found = lines.groupBy("city", "rep_period").agg(
        (F.count_if(F.col("fakt_amt").isNull()) > 0).alias("missing_amount"),
        (F.count_distinct("side") < 2).alias("missing_side"),
        (F.count_if(F.col("label").isNull()) > 0).alias("unclassified_lines"))
    within_year = Window.partitionBy("city", F.year("rep_period")).orderBy("rep_period")
    revenues = F.round("total_revenues", 8)
    fell = F.coalesce(revenues < F.lag(revenues).over(within_year), F.lit(False))
    reasons = {"missing_amount": F.col("missing_amount"), "missing_side": F.col("missing_side"),
               "revenues_fell": F.col("fell"), "unclassified": F.col("unclassified_lines")}
    listed = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in reasons.items()]))
    return fiscal.withColumn("fell", fell).join(found, ["city", "rep_period"]).select(
        *fiscal.columns, (F.size(listed) == 0).alias("is_released"), listed.alias("reasons"))


def gated_release(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the indicators that pass all checks to ``<out_dir>/released`` and all others,
    with the reasons, to ``<out_dir>/held``. Each replaces what an earlier run wrote.
    Returns both together."""
    t = Tables(spark, base_dir)
    out = out_dir or new_work_dir(spark, "gated-release")
    lines = stored(t.lines().where("fund_typ = 'T'"), "released-lines")
    fiscal = fiscal_from_lines(lines, t.budget_codes, t.rules).select(*FISCAL_COLUMNS)
    labelled = attach_city(lines, t.budget_codes, how="inner").withColumn(
        "label", t.rules.label_for_side(F.col("side"), F.col("code"), 1))
    judged = stored(held_back(fiscal, labelled), "judged-indicators")

    def replace(rows: DataFrame, name: str) -> DataFrame:
        rows.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{out}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{out}/{name}")

    return replace(judged.where("is_released"), "released").unionByName(replace(judged.where("not is_released"), "held"))
