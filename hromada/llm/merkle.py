"""Merkle manifest of a table: one root hash for all rows, and a proof for each.

Rows of one group are the leaves of a tree, in order. Nodes are appended one after
another; as soon as an open subtree gets its sibling, both become one subtree and the
witnesses of the rows below each are extended by the hash of the other. Each
aligned block of rows is appended in one task. The roots of the blocks are then
appended in the same way, until one node is left, and their witnesses complete
those of the rows. The roots of the groups are the leaves of one more tree.

Hashes are SHA-256 in lower-case hex; a node is the hash of its children's hashes,
joined as text. The last node of a level may have no sibling: then its hash alone
makes the node above.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hromada.llm.common import id_remainder
from hromada.operators.dims import bounded_broadcast
from hromada.operators.ordering import number_rows
from hromada.session import stored

# Levels of the tree that one task builds: blocks of up to 512 nodes.
BLOCK_LEVELS = 9
# What stands before and after a node's hash in the input of the node above.
WITNESS = "array<struct<before: string, after: string>>"
COLUMNS = ("source", "lang", "n_chars", "text")


def row_hash(*columns: Column) -> Column:
    """The hash of a row: each value as its length in bytes, a colon and its text; ``-`` for NULL."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


class OpenSubtrees:
    """The complete subtrees of the nodes appended so far, largest first.

    ``witnesses`` holds what is known of each node's proof: it grows by one step
    whenever a subtree above the node gets its sibling.
    """

    def __init__(self) -> None:
        self.open: list[tuple[int, str, int]] = []  # levels, hash, first node
        self.witnesses: list[list[tuple[str, str]]] = []

    def _extend(self, first: int, last: int, before: str, after: str) -> None:
        step = (before, after)
        for i in range(first, last):
            self.witnesses[i].append(step)

    def append(self, node: str) -> None:
        self.witnesses.append([])
        level, first, end = 0, len(self.witnesses) - 1, len(self.witnesses)
        while self.open and self.open[-1][0] == level:
            _, left, start = self.open.pop()
            self._extend(start, first, "", node)
            self._extend(first, end, left, "")
            level, node, first = level + 1, _hash(left + node), start
        self.open.append((level, node, first))

    def close(self, levels: int | None) -> str:
        """Complete the tree without further nodes; with ``levels``, up to that height."""
        end = len(self.witnesses)
        level, node, first = self.open.pop()
        while self.open or (levels is not None and level < levels):
            if self.open and self.open[-1][0] == level:
                _, left, start = self.open.pop()
                self._extend(start, first, "", node)
                self._extend(first, end, left, "")
                node, first = _hash(left + node), start
            else:
                self._extend(first, end, "", "")
                node = _hash(node)
            level += 1
        return node


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _append_blocks(nodes: DataFrame) -> DataFrame:
    """Per node its witness inside its block, ``block`` and ``block_root``.

    ``nodes`` has ``tree``, ``position`` (from 0, without gaps), ``node`` and ``single``:
    whether the tree has no other block.
    """
    def append(table: pa.Table) -> pa.Table:
        table = table.sort_by("position")
        subtrees = OpenSubtrees()
        for node in table["node"].to_pylist():
            subtrees.append(node)
        root = subtrees.close(None if table["single"][0].as_py() else BLOCK_LEVELS)
        steps = [[{"before": b, "after": a} for b, a in w] for w in subtrees.witnesses]
        return pa.table({
            "tree": table["tree"], "position": table["position"], "block": table["block"],
            "witness": pa.array(steps, pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))),
            "block_root": pa.array([root] * len(table), pa.string())})

    blocks = nodes.withColumn("block", F.shiftright("position", BLOCK_LEVELS))
    return blocks.groupBy("tree", "block").applyInArrow(
        append, f"tree long, position long, block long, witness {WITNESS}, block_root string")


def witnesses(nodes: DataFrame) -> DataFrame:
    """The ``witness`` and the ``root`` of every node.

    ``nodes`` has ``tree`` (a number), ``position`` (from 0, without gaps) and ``node``
    (its hash). Any number of trees grow at once, each to any size.
    """
    levels = []
    while True:
        sizes = nodes.groupBy("tree").agg((F.max("position") < 1 << BLOCK_LEVELS).alias("single"))
        done = stored(_append_blocks(nodes.join(bounded_broadcast(sizes), "tree")), "merkle-blocks")
        levels.append(done)
        if done.where("block > 0").isEmpty():
            break
        # A tree of one block is complete; its root is no node of a further level.
        tall = done.where("block > 0").select("tree").distinct()
        nodes = done.where(F.col("position") == F.shiftleft("block", BLOCK_LEVELS)).join(
            bounded_broadcast(tall), "tree", "left_semi").select(
            "tree", F.col("block").alias("position"), F.col("block_root").alias("node"))
    above = None
    for level in reversed(levels):
        if above is None:
            found = level.select("tree", "position", "witness", F.col("block_root").alias("root"))
        else:
            upper = above.select("tree", F.col("position").alias("block"), F.col("witness").alias("more"), "root")
            found = level.join(bounded_broadcast(upper), ["tree", "block"], "left").select(
                "tree", "position", F.concat("witness", F.coalesce("more", F.array().cast(WITNESS))).alias("witness"),
                F.coalesce("root", "block_root").alias("root"))
        above = found
    return above


def fold(leaf: Column, witness: Column) -> Column:
    """The root that follows from a row's hash and its witness."""
    return F.aggregate(witness, leaf, lambda node, w: F.sha2(F.concat(w["before"], node, w["after"]), 256))


def proof_hash(witness: Column) -> Column:
    """The hash of all sibling hashes of a witness, from the leaf up."""
    return F.sha2(F.array_join(F.transform(witness, lambda w: F.concat(w["before"], w["after"])), ""), 256)


def manifest(docs: DataFrame, others: dict[str, Column] | None = None) -> DataFrame:
    """Every row's place in the Merkle tree of ``docs``.

    Reads ``doc_id`` and ``COLUMNS``. Rows are grouped by ``lang``, NULL first, and
    ordered by ``doc_id``, NULL first, then by their hash, so neither the order nor the
    partitions of the input matter. Returns ``doc_id``, ``leaf`` (the row's hash),
    ``subroot`` (of its language), ``root`` (of the table), ``witness`` (the steps from
    the leaf to the root) and ``others``, further values computed from the row. Repeated
    rows are leaves of their own; an empty table gives an empty result.
    """
    others = others or {}
    leaves = docs.select("doc_id", "lang", row_hash(F.col("doc_id"), *map(F.col, COLUMNS)).alias("leaf"),
                         *[c.alias(name) for name, c in others.items()])
    order = [F.col("doc_id").asc_nulls_first(), F.col("leaf")]
    placed = stored(number_rows(leaves, order, within=("lang",)), "merkle-leaves")
    trees = number_rows(placed.select("lang").distinct(), [F.col("lang").asc_nulls_first()], "tree")
    trees = stored(trees.withColumn("tree", F.col("tree") - 1), "merkle-trees")

    rows = stored(placed.alias("p").join(
        bounded_broadcast(trees).alias("t"), F.col("p.lang").eqNullSafe(F.col("t.lang"))).select(
        "doc_id", "tree", (F.col("position") - 1).alias("position"), "leaf", *others), "merkle-rows")
    lower = witnesses(rows.select("tree", "position", F.col("leaf").alias("node")))
    subroots = lower.where("position = 0").select(
        F.lit(0).cast("long").alias("tree"), F.col("tree").alias("position"), F.col("root").alias("node"))
    upper = witnesses(stored(subroots, "merkle-subroots")).select(
        F.col("position").alias("tree"), F.col("witness").alias("more"), F.col("root").alias("table_root"))
    return rows.join(lower, ["tree", "position"]).join(bounded_broadcast(upper), "tree").select(
        "doc_id", "leaf", F.col("root").alias("subroot"), F.col("table_root").alias("root"),
        F.concat("witness", "more").alias("witness"), *others)


def verified_manifest(spark, folder: str) -> DataFrame:
    """The manifest of all documents of a table folder, checked against altered rows.

    One more character is claimed for a fixed seventh of the documents; folding
    their hashes must miss the root, and that of all others must give it.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    # Decimal, so that the largest number can grow too.
    claimed = F.col("n_chars").cast("decimal(20,0)") + F.when(id_remainder("doc_id", 7) == 0, 1).otherwise(0)
    seen = row_hash(F.col("doc_id"), *[claimed if c == "n_chars" else F.col(c) for c in COLUMNS])
    folded = manifest(docs, {"seen": seen}).select(
        "doc_id", "leaf", "subroot", "root", proof_hash(F.col("witness")).alias("proof_sha256"),
        fold(F.col("seen"), F.col("witness")).alias("folded_root"))
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))
