"""Quality rules judged per host, in built-in DataFrame functions only.

Every document is measured against simple text rules. Failures are counted per
host, each host's failure rates are pulled towards the typical rate by a beta
prior fitted over all hosts, and the host's verdict goes back to its documents:
a host that publishes almost only bad pages also loses those that pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hromada.session import stored

SPACE = " \t\n\u000b\u000c\r"
SYMBOLS = "#*$%&|<>"
# How many neighbouring words make a sequence that should not come back.
WINDOW = 3


@dataclass(frozen=True)
class Limits:
    """When a document fails a rule, and which share of failures condemns a host."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.5
    max_duplicate_line_share: float = 0.5
    max_host_rate: float = 0.8


def words(text: Column) -> Column:
    """The runs of characters other than ASCII white space."""
    return F.array_remove(F.split(F.translate(text, SPACE[1:], " " * (len(SPACE) - 1)), " "), "")


def _with_repeats(docs: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words in a three-word sequence found at least twice.

    Each sequence becomes its 64-bit hash and its position. Sorting these brings
    equal sequences side by side, however long the text is.
    """
    starts_at = [F.slice("words", k + 1, F.greatest(F.col("n_words") - WINDOW + 1, F.lit(0)))
                 for k in range(WINDOW)]
    sequences = F.arrays_zip(*[s.alias(f"w{k}") for k, s in enumerate(starts_at)])
    hashed = F.transform(sequences, lambda s, i: F.struct(F.xxhash64(s).alias("hash"), i.alias("at")))

    def same(x: Column, i: Column) -> Column:
        return x["hash"] == F.get("hashed", i)["hash"]

    again = F.filter("hashed", lambda x, i: same(x, i - 1) | same(x, i + 1))
    gaps = F.zip_with("starts", F.slice("starts", 2, F.greatest(F.size("starts"), F.lit(1))),
                      lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
    return (
        docs.withColumn("hashed", F.sort_array(hashed))
        .withColumn("starts", F.sort_array(F.transform(again, lambda x: x["at"])))
        .withColumn("n_repeat_words", F.aggregate(gaps, F.lit(0).cast("long"), lambda s, x: s + x))
        .drop("hashed", "starts")
    )


def measure(docs: DataFrame, host: str, limits: Limits = Limits()) -> DataFrame:
    """Per document: its measures and the rules it fails.

    ``n_words``; ``word_chars``, characters in words; ``n_symbols``, characters
    that are markup or currency signs; ``n_dup_lines``, lines with a word that
    equal an earlier line; ``n_repeat_words``; ``base_failed``, too short or
    mostly repetition; ``symbol_failed``; ``lines_failed``. A NULL text has no words.
    """
    text = F.coalesce("text", F.lit(""))
    # Lines without a word hold nothing but white space: they become "" and go.
    lines = F.filter(F.split(text, "\n"), lambda x: F.translate(x, SPACE, "") != "")
    found = docs.select(
        "doc_id", F.col(host).alias("host"), words(text).alias("words"), lines.alias("lines"),
        F.length(F.translate(text, SPACE, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
    ).withColumn("n_words", F.size("words").cast("long"))
    measured = _with_repeats(found).select(
        "doc_id", "host", "n_words", "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").alias("n_lines"), "n_repeat_words")
    n = F.col("n_words")
    return measured.withColumns({
        "base_failed": (n < limits.min_words)
        | (100 * F.col("n_repeat_words") > limits.max_repeat_percent * n),
        "symbol_failed": F.col("n_symbols") > limits.max_symbols_per_word * n,
        "lines_failed": F.col("n_dup_lines") > limits.max_duplicate_line_share * F.col("n_lines"),
    }).drop("n_lines")


RULES = ("base_failed", "symbol_failed", "lines_failed")


def host_rates(measured: DataFrame) -> DataFrame:
    """Per host and rule the failure rate after shrinking, as ``<rule>_rate``.

    The prior is a beta distribution with the mean and variance of the rates of
    all hosts, so a host with few documents stays near the typical rate. Rows
    without a host belong to none.
    """
    hosts = stored(measured.where("host is not null").groupBy("host").agg(
        F.count(F.lit(1)).alias("n_docs"), *[F.count_if(r).alias(r) for r in RULES]), "host-failures")
    spread = hosts.agg(*[f(F.col(r) / F.col("n_docs")).alias(f"{r}_{name}") for r in RULES
                         for name, f in (("mean", F.avg), ("var", F.var_pop))]).first()
    rates = {}
    for rule in RULES:
        mean, var = spread[f"{rule}_mean"] or 0.0, spread[f"{rule}_var"] or 0.0
        # Prior documents: how many documents the typical rate counts for.
        weight = min(1000.0, max(1.0, mean * (1 - mean) / var - 1)) if var > 0 else 1000.0
        rates[f"{rule}_rate"] = (F.col(rule) + mean * weight) / (F.col("n_docs") + weight)
    return hosts.select("host", "n_docs", *[c.alias(k) for k, c in rates.items()])


def judge_by_host(docs: DataFrame, host: str = "source", limits: Limits = Limits()) -> DataFrame:
    """Measures and verdict of every document.

    Reads ``doc_id``, ``text`` and the column named by ``host``. Returns one row
    per input row: the measures, ``base_failed``, ``host_rate`` (the worst
    shrunken failure rate of its host, NULL without a host) and ``kept``: the
    document passes the base rules and its host is not condemned. Repeated rows
    count as often as they occur; an empty table gives an empty result.
    """
    measured = stored(measure(docs, host, limits), "document-measures")
    verdicts = host_rates(measured).select(
        "host", F.greatest(*[f"{r}_rate" for r in RULES]).alias("host_rate"))
    return measured.join(verdicts, "host", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.coalesce("host_rate", F.lit(0.0)) <= limits.max_host_rate)).alias("kept"),
        "host_rate")


def document_quality(spark, folder: str) -> DataFrame:
    """Quality verdicts of all documents of a table folder, by their source."""
    return judge_by_host(spark.read.parquet(f"{folder}/documents.parquet"))
