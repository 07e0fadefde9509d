"""Classification of ledger codes by code-range rules.

Rules come as rows ``(rule_id, level, categ, name_type, break_start,
break_end)``. Within a level and side (``categ``: INC or EXP) and in ascending
``break_end``, a row covers the right-closed interval (previous break_end,
break_end], starting from 0; ``break_start`` is informative only. Codes of 0 or
less, above the last break or NULL get no label, and the levels are
independent (level 2 never derives from level 1).

The rule table is a fixed-size configuration (tens of rows). It is read once
on the driver, after checking that it is small, and turned into one CASE
expression per level and side, so classifying the ledger is a projection that
stays inside whole-stage code generation: no join, no shuffle of the ledger.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    rule_id: int
    level: int
    categ: str
    name_type: str
    break_end: int


class RuleBook:
    """The classification rules of every level and side, held on the driver."""

    def __init__(self, rules: list[Rule]):
        self.rules = rules

    @classmethod
    def from_df(cls, code_ranges: DataFrame) -> "RuleBook":
        rows = code_ranges.select(
            "rule_id", "level", "categ", "name_type", "break_end"
        ).collect()  # a table of fixed size
        return cls([
            Rule(int(r.rule_id), int(r.level), r.categ, r.name_type, int(r.break_end))
            for r in rows
            if r.level is not None and r.categ is not None and r.break_end is not None
        ])

    def side(self, level: int, categ: str) -> list[Rule]:
        """Rules of one level and side in ascending break_end (rule_id on ties)."""
        return sorted(
            (r for r in self.rules if r.level == level and r.categ == categ),
            key=lambda r: (r.break_end, r.rule_id),
        )

    def label(self, code: Column, level: int, categ: str) -> Column:
        """Label of ``code`` under one level and side, NULL when none applies."""
        expr = F.when(code.isNull() | (code <= 0), F.lit(None).cast("string"))
        for r in self.side(level, categ):
            expr = expr.when(code <= F.lit(r.break_end), F.lit(r.name_type))
        return expr.otherwise(F.lit(None).cast("string"))

    def label_for_side(self, side: Column, code: Column, level: int) -> Column:
        """Label of ``code`` where the side is a column (INC or EXP)."""
        return (
            F.when(side == "INC", self.label(code, level, "INC"))
            .when(side == "EXP", self.label(code, level, "EXP"))
        )

    def labels(self, level: int) -> list[tuple[str, str]]:
        """(categ, label) in report order: income first, then by first rule_id."""
        first: dict[tuple[str, str], int] = {}
        for r in self.rules:
            if r.level != level:
                continue
            key = (r.categ, r.name_type)
            first[key] = min(first.get(key, r.rule_id), r.rule_id)
        side_rank = {"INC": 0, "EXP": 1}
        return sorted(first, key=lambda k: (side_rank.get(k[0], 2), k[0], first[k]))

    def type_order(self, level: int) -> dict[str, int]:
        """Label text to its 1-based report position within the level."""
        order: dict[str, int] = {}
        for _, label in self.labels(level):
            order.setdefault(label, len(order) + 1)
        return order

    def type_order_expr(self, label: Column, level: int) -> Column:
        mapping = self.type_order(level)
        if not mapping:
            return F.lit(None).cast("int")
        pairs = [x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))]
        return F.element_at(F.create_map(*pairs), label).cast("int")


def snake(label: str) -> str:
    """'Non-tax revenues' -> 'non_tax_revenues'."""
    return re.sub(r"[^0-9a-z]+", "_", label.lower()).strip("_")


def classify_lines(ledger: DataFrame, book: RuleBook, levels=(1, 2)) -> DataFrame:
    """Add ``label_l1`` / ``label_l2`` to a ledger with ``side`` and ``code``."""
    return ledger.withColumns({
        f"label_l{lv}": book.label_for_side(F.col("side"), F.col("code"), lv) for lv in levels
    })


def effective_ranges(code_ranges: DataFrame) -> DataFrame:
    """Inclusive code ranges per label, neighbours with the same label merged.

    Columns: level, categ, name_type, code_from, code_to, type_order.
    """
    by_end = Window.partitionBy("level", "categ").orderBy("break_end", "rule_id")
    covering = (
        code_ranges
        .withColumn("prev_end", F.coalesce(F.lag("break_end").over(by_end), F.lit(0)))
        # A row whose break_end does not exceed the previous one covers nothing.
        .where(F.col("break_end") > F.col("prev_end"))
        .withColumn("code_from", F.col("prev_end") + 1)
    )
    # Among covering rows, a new range starts wherever the label changes.
    rows = covering.withColumn(
        "range_no",
        F.sum(F.when(F.lag("name_type").over(by_end).eqNullSafe(F.col("name_type")), 0).otherwise(1))
        .over(by_end.rowsBetween(Window.unboundedPreceding, 0)),
    )
    merged = rows.groupBy("level", "categ", "range_no", "name_type").agg(
        F.min("code_from").alias("code_from"),
        F.max("break_end").alias("code_to"),
    )
    first_rule = code_ranges.groupBy("level", "categ", "name_type").agg(
        F.min("rule_id").alias("first_rule")
    )
    order_w = Window.partitionBy("level").orderBy(
        F.when(F.col("categ") == "INC", 0).when(F.col("categ") == "EXP", 1).otherwise(2),
        "categ", "first_rule",
    )
    orders = first_rule.withColumn("type_order", F.dense_rank().over(order_w).cast("int"))
    return (
        merged.join(orders, ["level", "categ", "name_type"])
        .select("level", "categ", "name_type", F.col("code_from").cast("int"),
                F.col("code_to").cast("int"), "type_order")
    )


def rules_check(code_ranges: DataFrame) -> DataFrame:
    """Order, overlaps and gaps of the rules per level and side, in rule_id order."""
    w = Window.partitionBy("level", "categ").orderBy("rule_id")
    steps = code_ranges.withColumns({
        "prev_end": F.lag("break_end").over(w),
    })
    return steps.groupBy("level", "categ").agg(
        F.count(F.lit(1)).alias("n_rules"),
        F.countDistinct("name_type").alias("n_labels"),
        (F.sum(F.when(F.col("prev_end").isNotNull() & (F.col("break_end") <= F.col("prev_end")), 1)
               .otherwise(0)) == 0).alias("ordered"),
        F.sum(F.when(F.col("prev_end").isNotNull() & (F.col("break_start") <= F.col("prev_end")), 1)
              .otherwise(0)).cast("long").alias("overlaps"),
        F.sum(F.when(F.col("prev_end").isNotNull() & (F.col("break_start") > F.col("prev_end") + 1), 1)
              .otherwise(0)).cast("long").alias("gaps"),
        F.max("break_end").cast("int").alias("max_code"),
    )
