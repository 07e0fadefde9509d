"""CSV exports, wide tables, page data and restated indicators."""

import csv
import io
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hromada.functions.periods import parse_period
from hromada.operators.classify import snake
from hromada.operators.history import line_versions
from hromada.operators.ordering import number_rows
from hromada.plans import comparisons, exports, history, statements
from hromada.plans.tables import Tables
from hromada.sources.dictionary import dictionary_schema, read_dictionary, struct_for, typed_ingest
from hromada.sources.exports import export_records, misshapen_records, typed_records


def test_typed_exports_equal_a_plain_reader(spark, sf001, scratch):
    got = {(r.export_id, r.record_no): r for r in exports.typed_csv_ingest(spark, sf001, out_dir=scratch).collect()}
    seen = 0
    for file in spark.read.parquet(f"{sf001}/income_exports.parquet").collect():
        header, *records = [r for r in csv.reader(io.StringIO(file.csv_text)) if r]
        for no, cells in enumerate(records, 1):
            row = got.get((file.export_id, no))
            assert (row is not None) == (len(cells) == len(header))
            if row is None:
                continue
            seen += 1
            named = dict(zip([h.upper() for h in header], cells))
            bad = []
            for column in ("zat_amt", "plans_amt", "fakt_amt"):
                cell = named.get(column.upper(), "")
                if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", cell.strip(" ")) and len(cell.strip(" ").split(".")[0]) <= 18:
                    assert row[column] == Decimal(cell.strip(" ")).quantize(Decimal("0.01"), ROUND_HALF_UP)
                else:
                    assert row[column] is None
                    bad += [f"{column}={cell}"] if cell.strip(" ") not in ("", "NA") else []
            assert [b for b in row.bad_cells if "_amt=" in b] == sorted(bad)
            assert row.name_inc == (named["NAME_INC"] if named["NAME_INC"] not in ("", "NA") else None)
    assert seen == len(got) > 0


def test_odd_export_cells(spark, sf0001):
    # A file made up for the test, with reordered columns and broken cells.
    text = ('NOTE,fakt_amt,"Cod_Inco",name_inc,cod_budget\r\n\r\nx, 1.005 ,12,"a ""b"", c",0100\n'
            ',1e5,99999999999,NA,"NA"\r\n1,2\n"","-2.5","7.0",,"01"\n')
    files = spark.createDataFrame([(1, "a.csv", text), (2, "b.csv", None), (3, "c.csv", "")],
                                  "export_id long, file_name string, csv_text string")
    schema = struct_for(dictionary_schema(read_dictionary(spark, sf0001)), "INCOMES")
    records = export_records(files)
    rows = typed_records(records, schema).orderBy("record_no").collect()
    assert [(r.record_no, r.fakt_amt, r.cod_inco, r.name_inc, r.cod_budget) for r in rows] == [
        (1, Decimal("1.01"), 12, 'a "b", c', "0100"), (2, None, None, None, None), (4, Decimal("-2.50"), None, None, "01")]
    assert [[tuple(b) for b in r.bad] for r in rows] == [
        [], [("cod_inco", "99999999999"), ("fakt_amt", "1e5")], [("cod_inco", "7.0")]]
    assert [(r.record_no, r.record) for r in misshapen_records(records).collect()] == [(3, "1,2")]


def test_wide_statement_equals_long(spark, sf0001, scratch):
    wide = exports.statement_level2_wide(spark, sf0001, scratch)
    long = {(r.city, r.rep_period, snake(r.label or "unclassified")): r.value
            for r in statements.statement_level2(spark, sf0001).collect() if r.value is not None}
    rows = wide.collect()
    assert long == {(r.city, r.rep_period, c): r[c] for r in rows for c in wide.columns[2:] if r[c] is not None}
    assert spark.read.option("header", True).csv(f"{scratch}/statement_csv").count() == len(rows)


def test_restatements_equal_a_table_of_first_rows(spark, sf001, scratch):
    t = Tables(spark, sf001)
    for name in ("income_lines", "expense_lines"):
        code = "cod_inco" if name == "income_lines" else "cod_cons_ek"
        line = Window.partitionBy("cod_budget", parse_period(F.col("rep_period")), "fund_typ", code)
        t.raw(name).withColumn("n", F.row_number().over(line.orderBy("loaded_at", F.desc_nulls_last("fakt_amt")))).where(
            "n = 1").drop("n").write.parquet(f"{scratch}/{name}.parquet")
    t.budget_codes.write.parquet(f"{scratch}/budget_codes.parquet")
    t.code_ranges.write.parquet(f"{scratch}/code_ranges.parquet")
    first = {(r.city, r.rep_period): r for r in statements.fiscal_indicators(spark, scratch).collect()}
    latest = {(r.city, r.rep_period): r for r in statements.fiscal_indicators(spark, sf001).collect()}
    rows = history.indicator_restatements(spark, sf001).collect()
    assert len(rows) == len(latest) and any(r.revenues_change for r in rows)
    for r in rows:
        a, b = first[r.city, r.rep_period], latest[r.city, r.rep_period]
        assert (r.first_revenues, r.first_surplus) == (a.total_revenues, a.current_surplus)
        assert (r.latest_revenues, r.latest_surplus) == (b.total_revenues, b.current_surplus)


def test_return_to_older_amounts_is_a_version(spark):
    rows = spark.createDataFrame(
        [("f", "1", "2024", "T", None, d, 1, 1, v) for d, v in ((1, 5), (1, None), (2, 5), (3, None), (4, 5), (4, 5))],
        "feed string, cod_budget string, rep_period string, fund_typ string, code int, loaded_at int, "
        "zat_amt int, plans_amt int, fakt_amt int")
    got = line_versions(rows).orderBy("version").collect()
    assert [(r.version, r.fakt_amt, r.valid_from, r.valid_to) for r in got] == [(1, 5, 1, 3), (2, None, 3, 4), (3, 5, 4, None)]


def test_page_data_replaces_earlier_output(spark, sf0001, scratch):
    first = exports.site_data_build(spark, sf0001, scratch).collect()
    again = exports.site_data_build(spark, sf0001, scratch).collect()
    assert len(first) == 17 and sorted(map(str, first)) == sorted(map(str, again))
    want = comparisons.yoy_change(spark, sf0001, "core_income", 2023).agg(F.count("*"), F.sum("current")).first()
    row = next(r for r in again if r.indicator == "core_income" and r.year == 2023)
    assert row.n_rows == want[0] and abs(row.control_total - want[1]) < 1e-6


def test_numbers_and_shared_ranks_over_many_partitions(spark):
    rows = spark.range(2000).select((F.col("id") % 3).alias("g"), (F.col("id") * 7 % 50).alias("v"), "id")
    numbered = number_rows(rows, ["v", "id"]).orderBy("position").collect()
    assert [r.position for r in numbered] == list(range(1, 2001))
    assert [(r.v, r.id) for r in numbered] == sorted((r.v, r.id) for r in numbered)
    ranked = number_rows(rows, ["v"], "rank", within=("g",), ties=True).collect()
    assert all(r["rank"] == 1 + sum(o.g == r.g and o.v < r.v for o in ranked) for r in ranked[:100])


def test_quoted_cells_hold_any_character(spark, sf0001):
    # Names made up for the test, with line separators that are no line ends in CSV.
    names = ['a b', 'a\u0085b', 'say ""so"", twice', 'tab\there', " spaces ", " ", '""']
    text = "FAKT_AMT,NAME_INC\n" + "\n".join(f'{i},"{n}"' for i, n in enumerate(names)) + '\n1,2,3,4,5\n1,"2",\n7'
    files = spark.createDataFrame([(1, "a.csv", text)], "export_id long, file_name string, csv_text string")
    records = export_records(files)
    schema = struct_for(dictionary_schema(read_dictionary(spark, sf0001)), "INCOMES")
    rows = typed_records(records, schema).orderBy("record_no").collect()
    assert [r.name_inc for r in rows] == [n.replace('""', '"') for n in names]
    assert sorted(r.record for r in misshapen_records(records).collect()) == ['1,"2",', "1,2,3,4,5", "7"]


def test_unreadable_cells_are_never_lost(spark):
    raw = spark.createDataFrame([("1", "x"), ("1,5", "y"), (None, None)], "A string, B string")
    schema = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.StringType())])
    rows = typed_ingest(raw, schema, "bad").collect()
    assert [(r.a, r.b, [tuple(x) for x in r.bad]) for r in rows] == [
        (1, "x", []), (None, "y", [("a", "1,5")]), (None, None, [])]
    with pytest.raises(Exception, match="a can't hold 1,5"):
        typed_ingest(raw, schema).collect()
