"""Find benchmark passages in training documents by winnowing.

Of each run of ``span`` words only the smallest hash of the word k-grams inside counts.
Neighbouring runs mostly share it, so it is kept once for all of them, yet any two texts
that share ``span`` words in a row share one. These hashes are joined with those of the
benchmark, and each match is extended: every run that the hash stood for is compared
with the benchmark word by word. Built-in DataFrame functions only.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hromada.llm.common import fresh_name
from hromada.operators.dims import bounded_broadcast
from hromada.session import stored

# Everything in ASCII but digits and lower-case letters separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SPAN = 10
GRAM = 5


def words(text: Column) -> Column:
    """Words after lower-casing A to Z; NULL has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def _stride(span: int) -> int:
    """How many runs in a row can share one k-gram: as many as a run has k-grams."""
    return span - min(GRAM, span) + 1


def fingerprints(rows: DataFrame, spans: list[int]) -> DataFrame:
    """The columns of ``rows`` other than ``words``, with ``at`` and ``mark``.

    ``mark`` is the smallest k-gram hash of the run of words that starts at ``at``, for each
    length in ``spans``. It is left out where the run before has the same one, except at
    every ``_stride``-th word, so that each kept mark stands for a bounded number of runs.
    """
    others = [c for c in rows.columns if c != "words"]
    longest = max(spans)
    # The outer form spares a second evaluation of the words for a filter on their number.
    placed = rows.select(*others, F.transform("words", lambda w: F.xxhash64(w)).alias("hashes")).select(
        *others, "hashes", F.posexplode_outer("hashes").alias("at", "first"))
    near = placed.select(*others, "at", F.size("hashes").alias("n"), *[
        F.get("hashes", F.col("at") + i).alias(f"w{i + 1}") for i in range(-1, longest)])
    k = min(GRAM, longest)
    sizes = sorted({min(GRAM, s) for s in spans})
    grams = near.select(*others, "at", "n", *[
        F.xxhash64(*[f"w{i + j}" for j in range(k)]).alias(f"g{k}_{i}")
        for k in sizes for i in range(max(_stride(s) for s in spans if min(GRAM, s) == k) + 1)])

    def mark(span: int) -> Column:
        k, stride = min(GRAM, span), _stride(span)
        least = [F.col(f"g{k}_{i}") if stride == 1 else F.least(*[f"g{k}_{i + j}" for j in range(stride)]) for i in (0, 1)]
        new = (F.col("at") % stride == 0) | (least[0] != least[1])
        return F.when((F.col("at") + span <= F.col("n")) & new, least[1])

    return grams.select(*others, "at", F.explode(F.array(*[mark(s) for s in spans])).alias("mark")).where("mark IS NOT NULL")


def windows(rows: DataFrame, span: int) -> DataFrame:
    """One row per run of ``span`` words: the columns of ``rows`` other than ``words``, with
    ``span`` and ``passage``."""
    others = [c for c in rows.columns if c != "words"]
    starts = F.sequence(F.lit(1), F.size("words") - span + 1)
    return rows.where(F.size("words") >= span).select(*others, "words", F.explode(starts).alias("start")).select(
        *others, F.lit(span).alias("span"), F.concat_ws(" ", F.slice("words", F.col("start"), span)).alias("passage"))


def benchmark_hits(docs: DataFrame, items: DataFrame, span: int = SPAN) -> DataFrame:
    """Runs of words of ``docs`` (``doc_id``, ``text``) that occur in a benchmark item.

    Columns: ``doc_id``, ``text_key`` (a hash of the text, to tell rows apart
    that share an id), ``at``, ``span`` and ``item_id``. An item of fewer than
    ``span`` words is a single run of all its words.
    """
    listed = stored(items.select("item_id", words(F.col("text")).alias("words")).withColumn(
        "span", F.least(F.size("words"), F.lit(span))).where("span > 0"), "benchmark-words")
    spans = sorted(r.span for r in listed.select("span").distinct().collect()) or [span]
    by_span = {s: listed.where(F.col("span") == s).select("item_id", "words") for s in spans}
    known = stored(reduce(DataFrame.unionByName, [windows(rows, s) for s, rows in by_span.items()]).distinct(), "benchmark-windows")
    marks = stored(reduce(DataFrame.unionByName, [
        fingerprints(rows, [s]).select("mark", F.lit(s).alias("span"), F.lit(_stride(s)).alias("stride"))
        for s, rows in by_span.items()]).distinct(), "benchmark-marks")

    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    split = texts.select("doc_id", "text_key", words(F.col("text")).alias("words"))
    matches = fingerprints(split, spans).join(bounded_broadcast(marks), "mark").groupBy("doc_id", "text_key").agg(
        F.collect_set(F.struct("at", "span", "stride")).alias("matches"))
    matched = texts.alias("l").join(bounded_broadcast(stored(matches, "matched-documents")).alias("r"), _same_row()).select(
        "l.doc_id", "l.text_key", words(F.col("text")).alias("words"), "matches")
    single = matched.select("doc_id", "text_key", "words", F.explode_outer("matches").alias("match"))
    runs = single.select("doc_id", "text_key", "words", "match.span", F.explode(
        F.sequence("match.at", F.col("match.at") + F.col("match.stride") - 1)).alias("at"))
    passages = runs.select("doc_id", "text_key", "at", "span",
                           F.concat_ws(" ", F.slice("words", F.col("at") + 1, F.col("span"))).alias("passage"))
    return passages.join(bounded_broadcast(known), ["span", "passage"]).select("doc_id", "text_key", "at", "span", "item_id")


def _same_row(text_key: str = "text_key") -> Column:
    """Whether rows ``l`` and ``r`` have the same id, or both none, and the same text."""
    return F.col("l.doc_id").eqNullSafe(F.col("r.doc_id")) & (F.col(f"l.{text_key}") == F.col("r.text_key"))


def contamination(docs: DataFrame, items: DataFrame, span: int = SPAN) -> DataFrame:
    """How much of each document repeats benchmark items.

    Reads ``doc_id`` and ``text`` of ``docs``, ``item_id`` and ``text`` of
    ``items``. Returns one row per document row: ``doc_id``, ``n_words``,
    ``n_hit`` (words inside a window that occurs in an item), ``n_items``,
    ``items_sha256`` (hex digest of those items' ids, sorted as text and joined by
    commas) and ``contaminated``. NULL and empty texts have no words and match
    nothing; repeated items and rows change no result; without items nothing is hit.
    Rows without an id are judged by their text like all others.
    """
    hits = stored(benchmark_hits(docs, items, span), "benchmark-hits")
    key = ["doc_id", "text_key"]
    covered = hits.select(*key, F.explode(F.sequence("at", F.col("at") + F.col("span") - 1)).alias("word"))
    n_hit = covered.distinct().groupBy(*key).agg(F.count(F.lit(1)).alias("n_hit"))
    named = hits.select(*key, F.col("item_id").cast("string").alias("item")).distinct().groupBy(*key).agg(
        F.count("item").alias("n_items"), F.sort_array(F.collect_list("item")).alias("items"))
    found = n_hit.alias("l").join(named.alias("r"), _same_row()).select("l.*", "n_items", "items")
    counted = docs.select("doc_id", F.xxhash64("text").alias("text_key"),
                          F.size(words(F.col("text"))).cast("long").alias("n_words"))
    listed = F.concat_ws(",", F.coalesce("items", F.array().cast("array<string>")))
    return counted.alias("l").join(found.alias("r"), _same_row(), "left").select(
        "l.doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"), F.sha2(listed, 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"))


def without_benchmark(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the rows that repeat a benchmark passage, with or without an id."""
    hit = stored(benchmark_hits(docs, items).select("doc_id", "text_key").distinct(), "contaminated")
    key = fresh_name(docs, "text_key")
    return docs.withColumn(key, F.xxhash64("text")).alias("l").join(hit.alias("r"), _same_row(key), "left_anti").drop(key)


def benchmark_contamination(spark, folder: str) -> DataFrame:
    """Benchmark passages in all documents of a table folder."""
    return contamination(spark.read.parquet(f"{folder}/documents.parquet"),
                         spark.read.parquet(f"{folder}/benchmark.parquet"))
