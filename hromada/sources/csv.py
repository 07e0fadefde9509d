"""CSV scans for the portal's published files and lookup exports.

CSV binds columns by position, so files are read as text with their header and
typed by column name afterwards; a missing column fails loudly instead of
shifting the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hromada.sources.dictionary import typed_ingest


# Quotes inside cells are doubled, and spaces around a text belong to it.
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_csv(df: DataFrame, path: str) -> None:
    """``df`` as CSV with a header, replacing an earlier copy; NULL is an empty cell."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").options(**CSV_OPTIONS).csv(path)


def read_text_csv(spark: SparkSession, path: str, null_value: str = "NA") -> DataFrame:
    """Header CSV, every column as text; empty and ``null_value`` cells are NULL."""
    return (
        spark.read.options(**CSV_OPTIONS).option("inferSchema", False)
        .option("nullValue", null_value).option("multiLine", False)
        .csv(path)
    )


def scan_typed_csv(spark: SparkSession, path: str, schema: T.StructType,
                   null_value: str = "NA", bad_cells: str | None = None) -> DataFrame:
    """Header CSV typed by column name with ``schema``. Cells that don't fit end the job,
    or are listed in the column that ``bad_cells`` names."""
    return typed_ingest(read_text_csv(spark, path, null_value), schema, bad_cells)


# Columns of a ready-made indicator panel export.
INDICATOR_PANEL_SCHEMA = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("rep_period", T.DateType()),
    T.StructField("income", T.DoubleType()),
    T.StructField("core_income", T.DoubleType()),
    T.StructField("op_surplus", T.DoubleType()),
])

# Columns of a category-rules export (one file per level).
RULES_CSV_SCHEMA = T.StructType([
    T.StructField("categ", T.StringType()),
    T.StructField("name_type", T.StringType()),
    T.StructField("break_start", T.IntegerType()),
    T.StructField("break_end", T.IntegerType()),
])


def scan_indicator_panel(spark: SparkSession, path: str, null_value: str = "NA") -> DataFrame:
    """Indicator panel CSV (city, rep_period, income, core_income, op_surplus)."""
    return scan_typed_csv(spark, path, INDICATOR_PANEL_SCHEMA, null_value)


def scan_category_rules(spark: SparkSession, path: str, level: int, first_rule_id: int = 1) -> DataFrame:
    """A category-rules CSV as rule rows, numbered in file order.

    The export carries no rule id; the order of its lines is the rule order,
    so rows are numbered by their position in the file. Rule files are a few
    dozen lines (the classifier refuses tables above its size limit), so they
    are read as one partition to keep that order.
    """
    from pyspark.sql import functions as F
    from pyspark.sql import Window

    rows = scan_typed_csv(spark, path, RULES_CSV_SCHEMA).coalesce(1).withColumn(
        "_pos", F.monotonically_increasing_id())
    return rows.select(
        (F.row_number().over(Window.orderBy("_pos")) + F.lit(first_rule_id - 1)).cast("long").alias("rule_id"),
        F.lit(level).cast("int").alias("level"),
        "categ", "name_type", "break_start", "break_end",
    )
