"""Quality measures against a plain Python version, and host verdicts."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from hromada.llm.host_quality import judge_by_host, measure


def _measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seq = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(seq)
    inside = {i + k for i, s in enumerate(seq) if times[s] > 1 for k in range(3)}
    seen, dup = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(inside),
            len(words) < 50 or 100 * len(inside) > 50 * len(words))


def test_measures_equal_plain_version(spark):
    rng = random.Random(5)
    texts = [None, "", " \n\t ", "one", "a b", "a b c", "a a a a a", "x\n\nx\n x\nx", "é ü \U0001f600 b",
             "ab c " * 20000]
    for _ in range(60):
        texts.append("".join(rng.choice(["a", "b", "ccc", "#d", "é"]) + rng.choice([" ", "  ", "\n", "\t", " ", "\r\n"])
                             for _ in range(rng.randint(1, 200))))
    rows = [(i, t, None if i % 7 == 0 else f"h{i % 3}", "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, words string")
    got = {r.doc_id: tuple(r)[1:7] for r in judge_by_host(docs).collect()}
    assert got == {i: _measures(t) for i, t, *_ in rows}
    assert judge_by_host(docs.limit(0)).count() == 0


def test_bad_host_loses_good_pages_and_small_host_does_not(spark):
    def good(i):
        return " ".join(f"w{i}x{k}" for k in range(60))

    rows = [(i, "too short", "spam") for i in range(60)] + [(60, good(60), "spam")]
    rows += [(100 + i, good(i), f"site{i % 20}") for i in range(200)]
    rows += [(400, "too short", "tiny"), (401, good(401), "tiny"), (402, good(402), None)]
    kept = {r.doc_id: r.kept for r in judge_by_host(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert not kept[60] and not kept[0] and not kept[400]
    assert kept[401] and kept[402] and all(kept[100 + i] for i in range(200))


def test_a_very_long_text_without_repeats_has_none(spark):
    numbers = F.transform(F.sequence(F.lit(1), F.lit(4_000_000)), lambda x: x.cast("string"))
    doc = spark.range(1).select(F.col("id").alias("doc_id"), F.array_join(numbers, " ").alias("text"), F.lit("h").alias("source"))
    row = measure(doc, "source").first()
    assert (row.n_words, row.n_repeat_words, row.base_failed) == (4_000_000, 0, False)
