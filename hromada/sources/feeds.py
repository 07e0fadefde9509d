"""Raw ledger feeds and lookup tables: their declared schemas and typed reads.

A budget portal publishes four monthly feeds per local budget. Each row is one
budget, month ("MM.YYYY" text), fund and classification code, with amounts that
are cumulative within the calendar year. The feeds differ only in their code
column, name column and amount columns, which :class:`Feed` records.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(20, 2)


@dataclass(frozen=True)
class Feed:
    """One raw ledger feed: its table, code and name columns and amounts."""

    table: str
    code: str
    name: str
    amounts: tuple[str, ...]
    budget_item: str
    side: str | None = None

    @property
    def columns(self) -> list[str]:
        return [
            "rep_period", "fund_typ", "cod_budget", self.code, self.name,
            *self.amounts, "done_corr_year_pct", "loaded_at",
        ]

    @property
    def schema(self) -> T.StructType:
        fields = [
            T.StructField("rep_period", T.StringType()),
            T.StructField("fund_typ", T.StringType()),
            T.StructField("cod_budget", T.StringType()),
            T.StructField(self.code, T.IntegerType()),
            T.StructField(self.name, T.StringType()),
        ]
        fields += [T.StructField(a, MONEY) for a in self.amounts]
        fields += [
            T.StructField("done_corr_year_pct", T.DoubleType()),
            T.StructField("loaded_at", T.TimestampType()),
        ]
        return T.StructType(fields)

    @property
    def line_key(self) -> list[str]:
        """Columns identifying one ledger line (period parsed to a date)."""
        return ["cod_budget", "rep_period", "fund_typ", self.code]


INCOME = Feed(
    "income_lines", "cod_inco", "name_inc",
    ("zat_amt", "plans_amt", "fakt_amt"), "INCOMES", "INC",
)
EXPENSE = Feed(
    "expense_lines", "cod_cons_ek", "cod_cons_ek_name",
    (
        "zat_amt", "plans_amt", "fakt_amt", "fakt_v2mb_amt", "faktsik_amt",
        "faktsik_v2mb_amt", "faktspp_amt", "faktspp_v2mb_amt", "faktsid_amt",
        "faktsid_v2mb_amt",
    ),
    "EXPENSES", "EXP",
)
FINANCING = Feed(
    "financing_lines", "cod_fina", "name_fin",
    ("zat_amt", "fakt_amt"), "FINANCING_DEBTS",
)
CREDIT = Feed(
    "credit_lines", "cod_cred_kk", "cod_cred_kk_name",
    ("zat_amt", "plans_amt", "fakt_amt", "faktbn_amt"), "CREDITS",
)

FEEDS: dict[str, Feed] = {f.table: f for f in (INCOME, EXPENSE, FINANCING, CREDIT)}

BUDGET_CODES_SCHEMA = T.StructType([
    T.StructField("cod_budget", T.StringType()),
    T.StructField("city", T.StringType()),
])

CODE_RANGES_SCHEMA = T.StructType([
    T.StructField("rule_id", T.LongType()),
    T.StructField("level", T.IntegerType()),
    T.StructField("categ", T.StringType()),
    T.StructField("name_type", T.StringType()),
    T.StructField("break_start", T.IntegerType()),
    T.StructField("break_end", T.IntegerType()),
])

COLUMN_DICTIONARY_SCHEMA = T.StructType([
    T.StructField("budget_item", T.StringType()),
    T.StructField("classification_type", T.StringType()),
    T.StructField("variable", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("col_type", T.StringType()),
])

LOOKUP_SCHEMAS = {
    "budget_codes": BUDGET_CODES_SCHEMA,
    "code_ranges": CODE_RANGES_SCHEMA,
    "column_dictionary": COLUMN_DICTIONARY_SCHEMA,
}


def table_path(base_dir: str, table: str) -> str:
    return f"{base_dir.rstrip('/')}/{table}.parquet"


def read_feed(spark: SparkSession, base_dir: str, feed: Feed | str) -> DataFrame:
    """Read a raw feed with its declared schema (a type mismatch fails the read)."""
    feed = FEEDS[feed] if isinstance(feed, str) else feed
    return spark.read.schema(feed.schema).parquet(table_path(base_dir, feed.table))


def read_lookup(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Read one of the small lookup tables with its declared schema."""
    return spark.read.schema(LOOKUP_SCHEMAS[table]).parquet(table_path(base_dir, table))


def read_in_file_order(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read parquet adding ``file_order``: the row's place in its file(s).

    Uses the reader's hidden ``_metadata`` columns, so the order is the file's
    own, not an artefact of partitioning.
    """
    from pyspark.sql import functions as F

    df = spark.read.schema(schema).parquet(path)
    return df.select(
        *schema.fieldNames(),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )
