"""The column dictionary: one typed schema per raw dataset.

The dictionary lists, per dataset (INCOMES, FINANCING_DEBTS, EXPENSES,
CREDITS), the source columns in file order with a one-letter type: ``c`` text,
``f`` category text, ``i`` integer, ``d`` number. Money columns (names ending
in ``_AMT``) become exact decimals, other numbers doubles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hromada.sources.feeds import COLUMN_DICTIONARY_SCHEMA, read_in_file_order, table_path


def spark_type(col_type: F.Column, variable: F.Column) -> F.Column:
    return (
        F.when(col_type.isin("c", "f"), F.lit("string"))
        .when(col_type == "i", F.lit("int"))
        .when((col_type == "d") & F.upper(variable).endswith("_AMT"), F.lit("decimal(20,2)"))
        .when(col_type == "d", F.lit("double"))
    )


def dictionary_schema(dictionary: DataFrame) -> DataFrame:
    """One row per dictionary row: column name, 1-based position, Spark type.

    ``dictionary`` must carry ``_file`` and ``_row`` (its place in the source
    file), as :func:`read_dictionary` gives.
    """
    w = Window.partitionBy("budget_item").orderBy("_file", "_row")
    return dictionary.select(
        "budget_item",
        F.lower("variable").alias("column_name"),
        F.row_number().over(w).cast("int").alias("position"),
        spark_type(F.col("col_type"), F.col("variable")).alias("spark_type"),
        (F.col("col_type") == "f").alias("is_category"),
        "description",
    )


def read_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_in_file_order(spark, table_path(base_dir, "column_dictionary"), COLUMN_DICTIONARY_SCHEMA)


def struct_for(schema_rows: DataFrame, budget_item: str) -> T.StructType:
    """The StructType of one dataset, fields in dictionary order."""
    rows = (
        schema_rows.where(F.col("budget_item") == budget_item)
        .select("column_name", "position", "spark_type", "description")
        .collect()  # one row per column of the dataset
    )
    fields = []
    for r in sorted(rows, key=lambda r: r.position):
        dtype = T._parse_datatype_string(r.spark_type)
        fields.append(T.StructField(r.column_name, dtype, True, {"description": r.description}))
    return T.StructType(fields)


def typed_ingest(raw_text: DataFrame, schema: T.StructType, bad_cells: str | None = None) -> DataFrame:
    """Type a text-only DataFrame (e.g. a CSV read without a schema) by column
    name, case-insensitively.

    A cell that its type can't hold ends the job with a message, unless ``bad_cells``
    names a further column: then the value is NULL and the cell is listed there, as
    an array of ``column`` and ``cell``.
    """
    by_lower = {c.lower(): c for c in raw_text.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in by_lower]
    if missing:
        raise ValueError(f"columns missing from the input: {missing}")
    values, bad = [], []
    for field in schema.fields:
        cell = F.col(by_lower[field.name.lower()])
        value = cell.try_cast(field.dataType)
        unreadable = cell.isNotNull() & value.isNull()
        bad.append(F.when(unreadable, F.struct(F.lit(field.name).alias("column"), cell.alias("cell"))))
        if bad_cells is None and not isinstance(field.dataType, T.StringType):
            told = F.concat(F.lit(f"{field.name} can't hold "), cell)
            value = F.when(unreadable, F.raise_error(told).cast(field.dataType)).otherwise(value)
        values.append(value.alias(field.name))
    if bad_cells is not None:
        values.append(F.array_compact(F.array(*bad)).alias(bad_cells))
    return raw_text.select(*values)
