"""CSV exports held as text, one file per row, typed by the column dictionary.

A file is split into records and cells with built-in functions, so a table of many
files is typed in parallel. What cannot be typed is kept: bad cells by column, and
records with a wrong number of cells as their whole text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hromada.operators.partitions import partition_count

WHOLE = r"^-?[0-9]+\z"
NUMBER = r"^-?[0-9]+(\.[0-9]+)?\z"
CSV_OPTIONS = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# A cell put behind each record: its place tells how many cells the record has.
CLOSE = "\u0003end\u0003"
FILES_PER_TASK = 100


def with_cells(rows: DataFrame, record: str, width: int, name: str) -> DataFrame:
    """Add ``name``: the cells of the CSV record in column ``record``, NULL if there are
    more than ``width``.

    Spark's own CSV parser does the splitting, once per record: its cells are generated
    columns, so no later step that uses them repeats it. Empty cells are NULL.
    """
    cells = [f"_c{i}" for i in range(width + 1)]
    parsed = F.from_csv(F.concat(record, F.lit("," + CLOSE)), ", ".join(f"{c} string" for c in cells), CSV_OPTIONS)
    count = F.array_position(F.array(*cells), CLOSE).cast("int") - 1
    return rows.select("*", F.inline_outer(F.array(parsed))).select(
        *rows.columns, F.when(count > 0, F.slice(F.array(*cells), 1, count)).alias(name))


def export_records(exports: DataFrame) -> DataFrame:
    """One row per record after the header: ``export_id``, ``file_name``, ``record_no``
    (from 1), ``record`` (its text), ``header`` (upper-case names) and ``cells``, NULL
    for a record with more cells than any header."""
    first_line = F.regexp_extract("csv_text", r"\A(?:\r?\n)*([^\n]*)", 1)
    count, width = exports.agg(F.count(F.lit(1)), F.max(F.size(F.split(first_line, ",")))).first()
    lines = F.filter(F.split("csv_text", r"\r?\n"), lambda line: line != "")
    # A stored table may hold all files in one piece, which a single task would read.
    files = exports.repartition(partition_count(exports.sparkSession, count, FILES_PER_TASK)).select(
        "export_id", "file_name", lines.alias("lines")).where(F.size("lines") > 1)
    headed = with_cells(files.withColumn("first", F.col("lines")[0]), "first", width or 1, "names")
    records = headed.select(
        "export_id", "file_name", F.transform("names", F.upper).alias("header"),
        F.posexplode(F.slice("lines", 2, F.size("lines"))).alias("at", "record"))
    return with_cells(records, "record", width or 1, "cells").select(
        "export_id", "file_name", (F.col("at") + 1).alias("record_no"), "record", "header", "cells")


def _typed(cell: Column, kind: T.DataType) -> Column:
    if isinstance(kind, T.StringType):
        return F.when(~cell.isin("", "NA"), cell)
    text = F.trim(cell)
    value = F.when(text.rlike(WHOLE if isinstance(kind, T.IntegerType) else NUMBER), text.try_cast(kind))
    return F.when(F.abs(value) != float("inf"), value) if isinstance(kind, T.DoubleType) else value


def _well_shaped() -> Column:
    return F.coalesce(F.size("cells") == F.size("header"), F.lit(False))


def typed_records(records: DataFrame, schema: T.StructType) -> DataFrame:
    """``records`` with one typed column per field of ``schema``, found by header name.

    Missing columns, empty cells and ``NA`` are NULL. Number cells that are no number,
    or one that their type can't hold, are NULL too and listed in ``bad``, an array
    of ``column`` and ``cell``. Records with a wrong number of cells drop out.
    """
    place = ["export_id", "file_name", "record_no"]
    # Found, typed and checked in three steps, so that each cell is found and typed once.
    found = records.where(_well_shaped()).select(*place, *[
        F.get("cells", F.array_position("header", f.name.upper()).cast("int") - 1).alias(f"_{f.name}") for f in schema])
    typed = found.select("*", *[_typed(F.col(f"_{f.name}"), f.dataType).alias(f.name) for f in schema])
    bad = [
        F.when(~F.trim(f"_{f.name}").isin("", "NA") & F.col(f.name).isNull(),
               F.struct(F.lit(f.name).alias("column"), F.col(f"_{f.name}").alias("cell")))
        for f in schema if not isinstance(f.dataType, T.StringType)
    ]
    return typed.select(*place, *schema.fieldNames(), F.array_compact(F.array(*bad)).alias("bad"))


def misshapen_records(records: DataFrame) -> DataFrame:
    """Records with more or fewer cells than their header, as text."""
    return records.where(~_well_shaped()).select(
        "export_id", "file_name", "record_no", "record")
