"""Jobs around files for and from other tools: CSV exports of the portal, wide
tables, and the data behind every choice of a published page."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hromada.operators import compare as cmp
from hromada.operators import statement as st
from hromada.operators.classify import snake
from hromada.operators.waterfall import surplus_waterfall
from hromada.plans.tables import Tables
from hromada.session import new_work_dir, stored
from hromada.sources import dictionary as dic
from hromada.sources import exports as ex
from hromada.sources.csv import scan_indicator_panel, write_csv
from hromada.sources.feeds import FEEDS

PAGE_YEARS = (2022, 2023, 2024)
PAGE_BASE_YEAR = 2021
PANEL_INDICATORS = ("income", "core_income", "op_surplus")


def typed_csv_ingest(spark: SparkSession, base_dir: str, budget_item: str = "INCOMES",
                     out_dir: str | None = None) -> DataFrame:
    """Rows of the portal's CSV exports, typed by the column dictionary.

    Writes ``<out_dir>/typed``, ``<out_dir>/bad_cells`` (file, record, column and text
    of each cell that can't be typed) and ``<out_dir>/bad_records`` (records with a
    wrong number of cells), each replacing an earlier run. Returns the typed rows.
    """
    out = out_dir or new_work_dir(spark, "csv-ingest")
    schema = dic.struct_for(dic.dictionary_schema(dic.read_dictionary(spark, base_dir)), budget_item)
    records = ex.export_records(spark.read.parquet(f"{base_dir.rstrip('/')}/income_exports.parquet"))

    def write(rows: DataFrame, name: str) -> DataFrame:
        rows.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{out}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{out}/{name}")

    typed = write(ex.typed_records(records, schema), "typed")
    write(typed.select("export_id", "file_name", "record_no", F.inline("bad")), "bad_cells")
    write(ex.misshapen_records(records), "bad_records")
    listed = F.array_sort(F.transform("bad", lambda b: F.concat(b["column"], F.lit("="), b["cell"])))
    feed = next(f for f in FEEDS.values() if f.budget_item == budget_item)
    columns = [c for c in feed.columns if c in schema.fieldNames()]
    return typed.select("export_id", "record_no", *columns, listed.alias("bad_cells"))


def statement_level2_wide(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                          current_dir: str | None = None) -> DataFrame:
    """The statement with one column per fine category, also written as CSV to
    ``<out_dir>/statement_csv``. A category without lines is NULL, an empty cell."""
    t = Tables(spark, base_dir, current_dir)
    labels = st.statement_labels(t.rules, 2)
    parts = st.city_parts(st.label_parts(t.lines(), t.rules, 2), t.budget_codes)
    wide = st.in_millions(st.wide_values(parts, labels).drop("fund_typ"), [*map(snake, labels), st.UNCLASSIFIED])
    rows = stored(wide, "statement-level2")
    write_csv(rows, f"{out_dir or new_work_dir(spark, 'statement-level2-csv')}/statement_csv")
    return rows


def panel_csv_report(spark: SparkSession, panel_csv: str, years: tuple[int, ...] = PAGE_YEARS,
                     base_year: int = PAGE_BASE_YEAR) -> DataFrame:
    """The year-on-year page for every indicator and year, from an indicator panel in CSV."""
    return cmp.yearly_changes(scan_indicator_panel(spark, panel_csv, null_value=""),
                              PANEL_INDICATORS, years, base_year)


def site_data_build(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                    current_dir: str | None = None) -> DataFrame:
    """Write the rows behind every selector choice of the pages; return control totals.

    Each dataset becomes ``<out_dir>/<dataset>``, partitioned by ``choice``, and replaces
    an earlier run. The totals are taken from what was written, one row per choice.
    """
    out = out_dir or new_work_dir(spark, "site-data")
    fiscal = stored(Tables(spark, base_dir, current_dir).fiscal().drop("fund_typ"), "site-fiscal")
    panel = st.indicator_panel(fiscal)
    overlays = [(i, None, None, cmp.seasonal_overlay(fiscal, i)) for i in cmp.FISCAL_INDICATORS]
    bridges = [(None, b, y, surplus_waterfall(fiscal, b, y)) for b in (PAGE_BASE_YEAR, *PAGE_YEARS)
               for y in PAGE_YEARS if b < y]
    changes = [(i, PAGE_BASE_YEAR, y, cmp.yoy_change(panel, i, y, PAGE_BASE_YEAR))
               for i in PANEL_INDICATORS for y in PAGE_YEARS]
    totals, listed = [], []
    for dataset, value, choices in (("seasonal_overlay", "value", overlays), ("surplus_waterfall", "value", bridges),
                                    ("yoy_change", "current", changes)):
        rows = reduce(DataFrame.unionByName, [
            df.withColumn("choice", F.lit(f"{i or 'all'}_{b or 'any'}_{y or 'any'}")) for i, b, y, df in choices])
        rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("choice").parquet(
            f"{out}/{dataset}")
        listed += [(dataset, f"{i or 'all'}_{b or 'any'}_{y or 'any'}", i, b, y) for i, b, y, _ in choices]
        totals.append(spark.read.schema(rows.schema).parquet(f"{out}/{dataset}").groupBy("choice").agg(
            F.count(F.lit(1)).alias("n_rows"), F.countDistinct("city").alias("n_cities"),
            F.sum(value).alias("control_total")).withColumn("dataset", F.lit(dataset)))
    choices = spark.createDataFrame(
        listed, "dataset string, choice string, indicator string, base_year int, year int")
    return choices.join(reduce(DataFrame.unionByName, totals), ["dataset", "choice"], "left").select(
        "dataset", "indicator", "base_year", "year", F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        F.coalesce("n_cities", F.lit(0)).alias("n_cities"), "control_total")
