"""Speculative word encoding against the tokenizers library."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from hromada.llm.tokens import tokenizer_folder
from hromada.llm.word_tokens import VOCABULARY, WordCodec, decode_ids, decode_lists, encode_texts, token_digests

PATH = os.path.join(tokenizer_folder(), VOCABULARY)
LISTS = pa.list_(pa.int32())
# Text made up for the test: control characters, marks, special tokens and letters whose
# lower case is longer or depends on the place in the word.
BITS = ["the", " ", "  ", "\n", "I'll", "'S", "é", "é", "ß", "漢字", "\U0001f600", "12", "½", "_", "!?", "\x00", "\x1c",
        "\x7f", "\x85", " ", " ", "İ", "Σ", "ǅ", "ﬁ", "ẛ̣", "aaa", "</w>", "<|", "<|endoftext|>", "<|startoftext|>"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def expected(library, text):
    ids = library.encode(text or "", add_special_tokens=False).ids
    return ids, library.decode(ids, skip_special_tokens=False)


def test_any_text_gets_the_ids_of_the_library(library):
    rng = random.Random(3)
    texts = [None, "", " ", "ab" * 30_000, "word " * 20_000, *("a" * n for n in range(60, 70))]
    texts += ["".join(rng.choices(BITS, k=rng.randint(1, 40))) for _ in range(3000)]
    texts += ["".join(rng.choices("etaoinshrdlu", k=rng.randint(1, 15))) for _ in range(5000)]
    codec = WordCodec(PATH)
    for _ in range(2):  # the second time all words are known
        ids, starts = codec.encode(texts)
        for text, start, end in zip(texts, starts, starts[1:]):
            got = ids[start:end].tolist()
            assert (got, decode_lists(pa.array([got], LISTS), PATH)[0].as_py()) == expected(library, text), (text or "")[:80]


def test_neighbours_stay_apart_exactly_if_merging_keeps_them(library):
    """The check of neighbours against merging the text of both."""
    codec, rng = WordCodec(PATH), random.Random(5)
    tokens = [t for t in codec.ids if t.isascii() and t.isalpha()]
    pairs = [(rng.choice(tokens), rng.choice(tokens)) for _ in range(4000)] + [(t, t) for t in tokens[:500]]
    ids = [[codec.ids[a], codec.ids[b]] for a, b in pairs]
    apart = codec.apart(*np.array(ids).T)
    for (a, b), both, kept in zip(pairs, ids, apart):
        # A last letter with an end mark would merge otherwise, so a rare mark stands behind.
        merged = codec.merged([a + b + "Ā"])[0].tolist()
        assert merged == codec.merged_long(a + b + "Ā")
        if len(merged) and codec.strings[merged[-1]] == "Ā" + codec.end:
            assert kept == (merged[:-1] == both), (a, b)


def test_every_row_is_encoded(spark, library, tmp_path):
    big = 2**60
    rows = [(None, "no id", 1), (big + 1, "one Text", 2), (big + 3, None, 3), (big + 3, "one Text", 3), (5, "", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    got = decode_ids(encode_texts(docs)).collect()
    want = [(i, *expected(library, text)) for i, text, _ in rows]
    assert sorted(map(str, ((r.doc_id, r.ids, r.decoded) for r in got))) == sorted(map(str, want))
    assert encode_texts(docs.limit(0)).count() == 0
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    digests = {(r.doc_id, r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in token_digests(spark, str(tmp_path)).collect()}
    assert digests == {(i, len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                        hashlib.sha256(text.encode()).hexdigest()) for i, ids, text in want}
