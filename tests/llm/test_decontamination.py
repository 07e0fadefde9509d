"""Benchmark passages against a brute-force search for every window."""

import hashlib
import random
import re

from hromada.llm.decontamination import benchmark_contamination, contamination, without_benchmark

DOCS = "doc_id long, text string, words string"
ITEMS = "item_id long, text string"


def _words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def _brute(docs, items):
    out = {}
    for doc_id, text, *_ in docs:
        words, hit, found = _words(text), set(), set()
        for item_id, passage in items:
            item = _words(passage)
            size = min(10, len(item))
            known = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if size else set()
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in known:
                    hit.update(range(i, i + size))
                    found.add(str(item_id))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out[doc_id] = (len(words), len(hit), len(found), digest, bool(hit))
    return out


def test_equals_brute_force(spark):
    rng = random.Random(11)
    vocabulary = ["Ab", "cd", "É1", "ef", "x-y", "ß", "9", "the", "of"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([12, 15, 30])))) for i in range(12)]
    items += [(20, "alone"), (21, "three short words"), (22, ""), (23, None), (24, items[0][1]), (0, items[0][1]),
              (25, "!?")]
    docs = []
    for i in range(60):
        words = rng.choices(vocabulary + ["free", "text", "more"], k=rng.randint(0, 80))
        if i % 3 == 0:
            part = (items[i % 12][1]).split()
            start = rng.randint(0, 3)
            words[5:5] = part[start:start + rng.randint(7, 14)]
        docs.append((i, rng.choice([" ", ", ", "\n"]).join(words).upper() if i % 4 else " ".join(words), "clash"))
    docs += [(100, None, None), (101, "", ""), (102, "we stand Alone.", ""), (103, "three, short: WORDS", ""),
             (104, "the " * 20000, "")]
    got = {r.doc_id: tuple(r)[1:] for r in contamination(
        spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)).collect()}
    want = _brute(docs, items)
    assert got == want
    kept = without_benchmark(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS))
    assert {r.doc_id for r in kept.collect()} == {i for i, w in want.items() if not w[-1]}


def test_tables_and_empty_benchmark(spark, data_root):
    docs = spark.createDataFrame([(1, "a b c", ""), (1, "a b c", "")], DOCS)
    rows = contamination(docs, spark.createDataFrame([], ITEMS)).collect()
    assert [(r.n_words, r.contaminated) for r in rows] == [(3, False)] * 2
    folder = f"{data_root}/sf0.001"
    read = [[tuple(r) for r in spark.read.parquet(f"{folder}/{t}.parquet").select(k, "text").collect()]
            for t, k in (("documents", "doc_id"), ("benchmark", "item_id"))]
    got = {r.doc_id: tuple(r)[1:] for r in benchmark_contamination(spark, folder).collect()}
    assert got == _brute(*read) and any(v[-1] for v in got.values())


def test_rows_without_id(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame([(None, f"so {passage}", ""), (None, "clean", ""), (1, passage, ""), (1, "clean", "")], DOCS)
    items = spark.createDataFrame([(7, passage)], ITEMS)
    got = sorted((r.n_words, r.n_hit, r.n_items, r.contaminated) for r in contamination(docs, items).collect())
    assert got == [(1, 0, 0, False)] * 2 + [(11, 11, 1, True), (12, 11, 1, True)]
    kept = without_benchmark(docs, items)
    assert kept.columns == docs.columns and {(r.doc_id, r.text) for r in kept.collect()} == {(None, "clean"), (1, "clean")}
