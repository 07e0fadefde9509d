"""Near-duplicate documents: a Jaccard join on word n-grams, found by MinHash banding.

1. Every text becomes a set of hashed word n-grams and a MinHash signature cut
   into bands. Texts with equal sets are one entry from here on.
2. Entries that share a band hash are candidates; they are tied together
   through the smallest entry of each band bucket, never as all pairs.
3. Within each tied group all n-gram sets are compared exactly. Large groups are
   cut into blocks, and each pair of blocks is one task that counts shared
   n-grams by matrix products; only counts and a spanning tree leave the task.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hromada.llm.common import small_batches, sorted_groups, text_ids
from hromada.operators.components import connected_components
from hromada.operators.dims import bounded_broadcast
from hromada.session import stored

WORD = re.compile(r"\w+")
# Documents per block and n-grams per block of a large group.
BLOCK_DOCS = 1000
BLOCK_GRAMS = 4_000_000
# Columns of the incidence matrix that are multiplied at once.
MATRIX_COLUMNS = 2048


@dataclass(frozen=True)
class Banding:
    """``bands`` bands of ``rows`` MinHash values each."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, similarity: float, recall: float, max_hashes: int = 128) -> Banding:
        """The banding with the most rows per band (the fewest false candidates)
        that finds a pair of exactly ``similarity`` with probability ``recall``
        using at most ``max_hashes`` values."""
        best = None
        for rows in range(1, max_hashes + 1):
            hit = similarity**rows
            bands = 1 if hit >= 1 else math.ceil(math.log(1 - recall) / math.log1p(-hit))
            if bands * rows > max_hashes:
                break
            best = cls(bands, rows)
        if best is None:
            raise ValueError(f"recall {recall} at {similarity} needs more than {max_hashes} hashes")
        return best


def gram_sets(texts: list[str | None], n: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's word n-grams.

    Words are runs of letters, digits and underscores in lower case. A text of
    fewer than ``n`` words has one gram, all its words; one without words has none.
    """
    words = [WORD.findall((t or "").lower()) for t in texts]
    flat = np.array([w for ws in words for w in ws], dtype=object)
    hashes = pd.util.hash_array(flat, categorize=False) if len(flat) else np.empty(0, np.uint64)
    out, start = [], 0
    for ws in words:
        h = hashes[start:start + len(ws)]
        start += len(ws)
        size = min(n, len(h))
        grams = np.full(len(h) - size + 1 if size else 0, size, np.uint64)
        for i in range(size):
            grams = (grams ^ h[i:len(h) - size + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
            grams ^= grams >> np.uint64(29)
        out.append(np.unique(grams))
    return out


def band_hashes(sets: list[np.ndarray], banding: Banding) -> np.ndarray:
    """One row per (non-empty) set: the hash of each band of its MinHash signature."""
    rng = np.random.default_rng(20)
    n = banding.bands * banding.rows
    factor = rng.integers(0, 2**63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    shift = rng.integers(0, 2**63, n, dtype=np.uint64)
    flat = np.concatenate(sets)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    out = np.empty((len(sets), banding.bands), np.uint64)
    value = np.empty_like(flat)
    for band in range(banding.bands):
        mixed = np.full(len(sets), band + 1, np.uint64)
        for k in range(band * banding.rows, (band + 1) * banding.rows):
            np.multiply(flat, factor[k], out=value)
            np.add(value, shift[k], out=value)
            mixed = (mixed ^ np.minimum.reduceat(value, starts)) * np.uint64(0xD6E8FEB86659FD93)
            mixed ^= mixed >> np.uint64(32)
        out[:, band] = mixed
    return out.view(np.int64)


def signatures(docs: DataFrame, n: int, banding: Banding) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_grams``, ``set_key`` (a digest of the
    n-gram set, NULL when it is empty) and ``bands``."""

    def sign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sets = gram_sets(frame["text"].tolist(), n)
            full = [i for i, s in enumerate(sets) if len(s)]
            keys, bands = [None] * len(sets), [None] * len(sets)
            if full:
                for i, row in zip(full, band_hashes([sets[i] for i in full], banding)):
                    keys[i] = hashlib.blake2b(sets[i].tobytes(), digest_size=16).digest()
                    bands[i] = row
            yield pd.DataFrame({"doc_id": frame["doc_id"], "n_grams": [len(s) for s in sets],
                                "set_key": keys, "bands": bands})

    signed = text_ids(docs.select("doc_id", "text")).mapInPandas(
        sign, "doc_id string, n_grams long, set_key binary, bands array<long>")
    return signed.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def _similar(left: list[np.ndarray], right: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which sets of ``left`` and ``right`` have at least this Jaccard similarity."""
    sets = left + right
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    values, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1  # a gram of a single set adds nothing to any intersection
    number = np.cumsum(shared) - 1
    keep = shared[column]
    owner, column = owner[keep], number[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(left), len(right)), np.float32)
    total = int(shared.sum())
    for first in range(0, total, MATRIX_COLUMNS):
        a, b = np.searchsorted(column, [first, first + MATRIX_COLUMNS])
        has = np.zeros((len(sets), min(MATRIX_COLUMNS, total - first)), np.float32)
        has[owner[a:b], column[a:b] - first] = 1
        common += has[:len(left)] @ has[len(left):].T
    union = sizes[:len(left), None] + sizes[None, len(left):] - common
    return common >= similarity * union - 1e-6


def _local_roots(linked: np.ndarray) -> np.ndarray:
    """Per row of a symmetric link matrix, the smallest row of its component."""
    label = np.arange(len(linked))
    while True:
        new = np.where(linked, label[None, :], len(label)).min(axis=1, initial=len(label))
        new = np.minimum(label, new)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _verify(groups: DataFrame, n: int, similarity: float) -> DataFrame:
    """Compare the sets of each pair of blocks; per entry: its number of links
    there, and the entry that stands for its component within the task."""

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = []
        for group in sorted_groups(frames, ["component", "low", "high"]):
            group = group.sort_values("node", ignore_index=True)
            sets = gram_sets(group["text"].tolist(), n)
            ids, copies = group["node"].to_numpy(), group["copies"].to_numpy()
            linked = np.zeros((len(ids), len(ids)), bool)
            if group["low"][0] == group["high"][0]:
                linked = _similar(sets, sets, similarity)
            else:
                low = (group["block"] == group["low"]).to_numpy()
                a, b = np.flatnonzero(low), np.flatnonzero(~low)
                if len(a) and len(b):
                    part = _similar([sets[i] for i in a], [sets[i] for i in b], similarity)
                    linked[np.ix_(a, b)] = part
                    linked[np.ix_(b, a)] = part.T
            linked &= ids[:, None] != ids[None, :]
            found.append(pd.DataFrame({"node": ids, "links": linked @ copies,
                                       "root": ids[_local_roots(linked)]}))
            if len(found) >= 500:
                yield pd.concat(found)
                found = []
        if found:
            yield pd.concat(found)

    node = groups.schema["node"].dataType.simpleString()
    keys = ["component", "low", "high"]
    return groups.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(
        compare, f"node {node}, links long, root {node}")


def near_duplicates(
    docs: DataFrame, n: int = 5, similarity: float = 0.8, recall: float = 0.9999
) -> DataFrame:
    """Group documents whose word n-gram sets have a Jaccard similarity of at
    least ``similarity``, directly or through others.

    Reads ``doc_id`` and ``text``; other columns may have any name. Returns one
    row per input row: ``doc_id``, ``class_id`` (the smallest id of its group),
    ``copy_of`` (the smallest id with the very same n-gram set) and ``n_links``
    (how many other documents are similar to it, copies included).

    ``recall`` is the least probability that a pair of exactly ``similarity`` is
    compared; more similar pairs are found with near certainty. Texts that are
    NULL, empty or without words are similar to nothing and stay alone, as do
    rows without id. Repeated rows count as copies; texts that share one id count
    as one document. An empty table gives an empty result.
    """
    small_batches(docs.sparkSession)
    signed = stored(signatures(docs, n, Banding.for_recall(similarity, recall)), "near-signatures")
    entries = signed.where(F.col("set_key").isNotNull() & F.col("doc_id").isNotNull()).groupBy(
        "set_key").agg(F.min("doc_id").alias("copy_of"), F.count(F.lit(1)).alias("copies"))
    entries = stored(entries, "near-entries")

    firsts = signed.where(F.col("set_key").isNotNull()).join(
        entries.select(F.col("copy_of").alias("doc_id"), "set_key"), ["doc_id", "set_key"], "left_semi")
    banded = firsts.select(F.col("doc_id").alias("src"), F.explode("bands").alias("band")).distinct()
    buckets = banded.groupBy("band").agg(
        F.min("src").alias("dst"), F.count(F.lit(1)).alias("members")).where("members > 1")
    ties = connected_components(banded.join(buckets, "band").select("src", "dst"))

    sizes = entries.groupBy(F.col("copy_of").alias("node")).agg(F.sum("copies").alias("copies")).join(
        signed.groupBy(F.col("doc_id").alias("node")).agg(F.max("n_grams").alias("n_grams")), "node")
    members = stored(ties.join(sizes, "node"), "near-members")
    blocks = members.groupBy("component").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / BLOCK_DOCS), F.ceil(F.sum("n_grams") / BLOCK_GRAMS)).alias("blocks"))
    placed = members.join(blocks, "component").withColumn(
        "block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    texts = docs.select(F.col("doc_id").alias("node"), "text").join(
        bounded_broadcast(placed), "node")
    pairs = texts.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        "block", "node", "copies", "text")
    verified = stored(_verify(pairs, n, similarity), "near-links")

    groups = connected_components(verified.select(F.col("node").alias("src"), F.col("root").alias("dst")))
    links = verified.groupBy("node").agg(F.sum("links").alias("links"))
    described = (
        entries.join(groups.withColumnRenamed("node", "copy_of"), "copy_of", "left")
        .join(links.withColumnRenamed("node", "copy_of"), "copy_of", "left")
        .select("set_key", "copy_of", F.coalesce("component", "copy_of").alias("class_id"),
                (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    )
    own = F.col("doc_id")
    return signed.select("doc_id", "set_key").join(described, "set_key", "left").select(
        "doc_id",
        F.when(own.isNotNull(), F.coalesce("class_id", own)).alias("class_id"),
        F.when(own.isNotNull(), F.coalesce("copy_of", own)).alias("copy_of"),
        F.when(own.isNotNull(), F.coalesce("n_links", F.lit(0))).otherwise(F.lit(0)).alias("n_links"),
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` without near duplicates: the smallest id of each group stays.

    Of rows that share an id one stays; rows without id stay as they are.
    """
    classes = stored(near_duplicates(docs), "near-classes")
    dropped = classes.where("class_id < doc_id").select("doc_id").distinct()
    repeated = classes.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    kept = docs.join(dropped, "doc_id", "left_anti")
    return kept.join(repeated, "doc_id", "left_anti").unionByName(
        kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))


def near_duplicate_report(spark, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents of a table folder."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
