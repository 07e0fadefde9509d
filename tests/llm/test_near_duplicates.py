"""Near duplicates against a brute-force comparison of all pairs."""

import random

from hromada.llm.near_duplicates import Banding, keep_one_of_each, near_duplicates

WORDS = [a + b for a in "bdfgklmnprst" for b in ("a", "e", "io", "u")]


def _made_up_texts(rng):
    """Random word salad with exact copies, slightly changed copies and odd rows."""
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(5, 120))) for _ in range(40)]
    for base in texts[:15]:
        for _ in range(rng.randint(1, 5)):
            words = base.split()
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = rng.choice(WORDS)
            texts.append(" ".join(words))
    return texts + ["one two", "One, two!", "", None, "!!!", "", texts[0], "long " * 30000]


def _grams(text):
    import re

    words = re.findall(r"\w+", (text or "").lower())
    k = min(5, len(words))
    return {tuple(words[i:i + k]) for i in range(len(words) - k + 1)} if k else set()


def _brute(rows):
    grams = {i: _grams(t) for i, t in rows}
    links = {i: 0 for i in grams}
    label = {i: i for i in grams}
    pairs = [(a, b) for a in grams for b in grams if a < b and grams[a] and grams[b]
             and len(grams[a] & grams[b]) >= 0.8 * len(grams[a] | grams[b])]
    for a, b in pairs:
        links[a] += 1
        links[b] += 1
    for _ in grams:
        for a, b in pairs:
            label[a] = label[b] = min(label[a], label[b])
    return {i: (label[i], links[i]) for i in grams}


def test_equals_brute_force_also_over_several_blocks(spark, monkeypatch):
    rows = list(enumerate(_made_up_texts(random.Random(3))))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = _brute(rows)
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates(docs).collect()}
    assert got == want
    monkeypatch.setattr("hromada.llm.near_duplicates.BLOCK_DOCS", 2)
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates(docs).collect()}
    assert got == want


def test_one_of_each_group_stays(spark):
    text = " ".join(WORDS)
    rows = [(1, text, "x"), (2, text, "y"), (3, "else here", "z"), (3, "else here", "z"),
            (None, text, "n"), (4, None, "q")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component string")
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.component) for r in kept.collect()) == [
        (0, "n"), (1, "x"), (3, "z"), (4, "q")]
    assert keep_one_of_each(docs.limit(0)).count() == 0


def test_banding_reaches_the_recall():
    b = Banding.for_recall(0.8, 0.9999)
    assert 1 - (1 - 0.8**b.rows) ** b.bands >= 0.9999 and b.rows * b.bands <= 128


def test_large_ids_beside_a_missing_one_stay_exact(spark):
    # Two texts made up for the test; the last row repeats the first.
    texts = {2**60 + 1: "a b c d e f g h", 2**60 + 3: "one two three four five six", None: "", 2**60 + 5: "a b c d e f g h"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates(docs).collect()}
    assert got == {2**60 + 1: 2**60 + 1, 2**60 + 3: 2**60 + 3, None: None, 2**60 + 5: 2**60 + 1}
