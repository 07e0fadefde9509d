"""Budget codes and the communities they belong to.

A community (city) has several budget codes: a 10-digit code used before 2021,
the 11-digit code used since (the old code followed by '0') and sometimes a
third 10-digit code ending in '10'. Codes are text: leading zeros matter and
codes are never compared as numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hromada.operators.components import connected_components
from hromada.operators.dims import bounded_broadcast
from hromada.session import stored


def attach_city(ledger: DataFrame, budget_codes: DataFrame, how: str = "left") -> DataFrame:
    """Add ``city`` by exact budget-code text; NULL (or dropped, for inner) when unknown."""
    codes = budget_codes.select("cod_budget", "city").dropDuplicates(["cod_budget"])
    return ledger.join(bounded_broadcast(codes), on="cod_budget", how=how)


def code_registry(budget_codes: DataFrame) -> DataFrame:
    """Per city: how many codes, which, how many old/new-form, and malformed ones."""
    code = F.col("cod_budget")
    good_shape = code.rlike(r"^[0-9]{10,11}\z")
    return budget_codes.groupBy("city").agg(
        F.count(F.lit(1)).alias("n_codes"),
        F.sort_array(F.collect_list(code)).alias("codes"),
        F.count(F.when(F.length(code) == 10, 1)).alias("n_old"),
        F.count(F.when(F.length(code) == 11, 1)).alias("n_new"),
        F.sort_array(F.collect_list(F.when(~good_shape, code))).alias("bad_codes"),
    )


def code_links(budget_codes: DataFrame) -> DataFrame:
    """Links between code forms of one budget, as (src, dst) pairs.

    A code is linked to the same code followed by '0', and a 10-character code
    ending in '00' to the code with the same first 8 characters ending in '10'.
    Both are equi-joins on a derived key, so no pairwise comparison is made.
    """
    codes = budget_codes.select("cod_budget").distinct()
    a = codes.alias("a")
    b = codes.alias("b")
    suffix = a.join(b, F.concat(F.col("a.cod_budget"), F.lit("0")) == F.col("b.cod_budget")).select(
        F.col("a.cod_budget").alias("src"), F.col("b.cod_budget").alias("dst"))
    ten = codes.where(F.length("cod_budget") == 10)
    a10 = ten.where(F.col("cod_budget").endswith("00")).alias("a")
    b10 = ten.where(F.col("cod_budget").endswith("10")).alias("b")
    variant = a10.join(
        b10, F.substring(F.col("a.cod_budget"), 1, 8) == F.substring(F.col("b.cod_budget"), 1, 8)
    ).select(F.col("a.cod_budget").alias("src"), F.col("b.cod_budget").alias("dst"))
    return suffix.unionByName(variant)


def lineage_groups(budget_codes: DataFrame) -> DataFrame:
    """Connected components of the code-form links, labelled by their smallest code.

    Columns: cod_budget, group_id, group_size, cities (sorted distinct names). A
    code without links is a group of its own.
    """
    codes = budget_codes.select("cod_budget", "city")
    linked = connected_components(code_links(budget_codes)).select(
        F.col("node").alias("cod_budget"), F.col("component").alias("linked"))
    labels = stored(codes.join(linked, "cod_budget", "left").select(
        "cod_budget", "city", F.coalesce("linked", "cod_budget").alias("group_id")), "code-groups")
    groups = labels.groupBy("group_id").agg(
        F.countDistinct("cod_budget").alias("group_size"),
        F.sort_array(F.collect_set("city")).alias("cities"),
    )
    return labels.select("cod_budget", "group_id").distinct().join(groups, "group_id").select(
        "cod_budget", "group_id", "group_size", "cities")


def _shortened(code: Column) -> Column:
    """The text itself and every text that is left when one character is removed."""
    places = F.sequence(F.lit(1), F.length(code))
    shorter = F.transform(places, lambda i: F.concat(F.substring(code, F.lit(1), i - 1), F.substring(code, i + 1, F.length(code))))
    return F.array_distinct(F.concat(F.array(code), F.when(F.length(code) > 0, shorter).otherwise(F.array().cast("array<string>"))))


def repair_codes(counted: DataFrame, budget_codes: DataFrame) -> DataFrame:
    """The known codes that each unknown code could be, one character apart.

    ``counted`` has ``cod_budget`` and ``n_rows``. Texts that are one inserted, removed or
    replaced character apart share a text with one character less, so both sides are
    joined on those; only the pairs found are compared. Ambiguous codes stay open:
    ``repaired_code`` is NULL unless there is exactly one candidate.
    """
    known = budget_codes.select("cod_budget", "city")
    unknown = stored(counted.join(bounded_broadcast(known), "cod_budget", "left_anti"), "unknown-codes")
    index = known.select(F.explode(_shortened(F.col("cod_budget"))).alias("part"), F.col("cod_budget").alias("candidate"), "city")
    pairs = unknown.select("cod_budget", F.explode(_shortened(F.col("cod_budget"))).alias("part")).join(index, "part")
    near = pairs.where(F.levenshtein("cod_budget", "candidate") == 1).select("cod_budget", "candidate", "city").distinct()
    found = near.groupBy("cod_budget").agg(
        F.sort_array(F.collect_set("candidate")).alias("candidates"),
        F.when(F.count_distinct("city") == 1, F.min("city")).alias("city"))
    return unknown.join(found, "cod_budget", "left").select(
        "cod_budget", F.coalesce("candidates", F.array().cast("array<string>")).alias("candidates"),
        F.when(F.size("candidates") == 1, F.col("candidates")[0]).alias("repaired_code"), "city", "n_rows")
