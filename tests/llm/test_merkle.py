"""The Merkle manifest against a tree built level by level."""

import hashlib
import random
import zlib

import pytest

from hromada.llm import merkle

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, leaf int, tree int"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    doc_id, text, lang, source, n_chars = row[:5]
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)])


def grow(nodes):
    """The root, and per node the steps to it as (before, after)."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        above = []
        for i in range(0, len(nodes), 2):
            above.append(h(*nodes[i:i + 2]))
        for leaf, i in enumerate(at):
            before, after = (nodes[i - 1], "") if i % 2 else ("", nodes[i + 1] if i + 1 < len(nodes) else "")
            paths[leaf].append((before, after))
            at[leaf] = i // 2
        nodes = above
    return nodes[0], paths


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append(row)
    langs = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    trees = []
    for lang in langs:
        members = sorted(groups[lang], key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r)))
        trees.append((members, *grow([leaf_of(r) for r in members])))
    root, tops = grow([subroot for _, subroot, _ in trees])
    return [(r, leaf_of(r), subroot, root, path + top) for (members, subroot, paths), top in zip(trees, tops)
            for r, path in zip(members, paths)]


def documents(n, seed=1):
    rng = random.Random(seed)
    rows = [(rng.choice([2**60, 0]) + i, rng.choice([None, "", "naïve text", "x" * 50]), rng.choice(["en", "en", "en", "é", "Z"]),
             rng.choice([None, "a:b"]), rng.choice([None, i, 2**63 - 1]), 0, 0) for i in range(n)]
    return rows + [(None, "no id", None, None, None, 0, 0)] * 2 + rows[:3]


@pytest.mark.parametrize("levels,n", [(2, 61), (9, 40), (3, 0)])
def test_manifest_equals_a_tree_built_by_hand(spark, monkeypatch, levels, n):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", levels)
    rows = documents(n)
    got = merkle.manifest(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    have = [(r.doc_id, r.leaf, r.subroot, r.root, [tuple(w) for w in r.witness]) for r in got]
    want = [(r[0], *rest) for r, *rest in expected(rows)]
    assert sorted(map(str, have)) == sorted(map(str, want))


def test_only_altered_rows_miss_the_root(spark, tmp_path):
    rows = documents(50, seed=2)[:50]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in merkle.verified_manifest(spark, str(tmp_path)).collect()}
    assert len(got) == 50 and any(not r.verified for r in got.values())
    for row, leaf, subroot, root, path in expected(rows):
        r = got[row[0]]
        altered = zlib.crc32(str(row[0]).encode()) % 7 == 0 and row[4] is not None
        node = leaf_of((*row[:4], row[4] + 1)) if altered else leaf
        for before, after in path:
            node = h(before, node, after)
        assert (r.leaf, r.subroot, r.root, r.folded_root) == (leaf, subroot, root, node)
        assert r.proof_sha256 == h(*[b + a for b, a in path]) and r.verified == (not altered)


def test_an_empty_table_has_no_rows(spark):
    assert merkle.manifest(spark.createDataFrame([], SCHEMA)).count() == 0
