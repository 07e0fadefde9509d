"""Packing: every token once, in order, and few sequences."""

import random
import zlib
from itertools import groupby

import numpy as np

from hromada.llm.packing import best_two_fit, pack_documents, pack_sequences
from hromada.llm.tokens import Encoder, tokenizer_folder


def test_sequences_hold_every_document_once(spark):
    rng = random.Random(8)
    texts = [None, "", "a"] + [" ".join(rng.choices(["the", "of", "Wort", "été"], k=rng.randint(1, 90)))
                               for _ in range(80)] + ["long text " * 20000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    rows = sorted(pack_sequences(docs, 64).collect(), key=lambda r: (r.sequence_id, r.offset))
    tokens = 0
    for _, pieces in groupby(rows, lambda r: r.sequence_id):
        at = 0
        for r in pieces:
            assert r.offset == at and len(r.ids) == r.length
            at += r.length
        assert at <= 64
        tokens += at
    encoder = Encoder(tokenizer_folder())
    for doc_id, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        ids = [i for r in own for i in r.ids]
        assert ids == [*encoder.encode(text).tolist(), 0]
        assert all(r.length == 64 for r in own[1:]) and [r.piece for r in own] == list(range(len(own)))
        assert all(zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 for r in own)
    n = len({r.sequence_id for r in rows})
    assert n <= -(-tokens // 64) + 2
    digest = pack_documents(docs, 64)
    assert digest.count() == len(rows) and digest.select("sequence_id").distinct().count() == n
    assert pack_documents(docs.limit(0)).count() == 0


def test_two_pieces_replace_one_that_fits_worse():
    assert sorted(map(sorted, best_two_fit(np.array([60, 30, 25, 15]), 100))) == [[0, 2, 3], [1]]
    assert best_two_fit(np.array([], int), 10) == []


def test_large_ids_beside_a_missing_one_stay_exact(spark):
    ids = [None, 2**60 + 1, 2**60 + 3, -(2**60) - 1]
    docs = spark.createDataFrame([(i, "some text") for i in ids], "doc_id long, text string")
    for packed in (pack_documents(docs, 64), pack_sequences(docs, 64)):
        assert packed.schema["doc_id"].dataType.simpleString() == "bigint"
        assert sorted(map(str, (r.doc_id for r in packed.collect()))) == sorted(map(str, ids))
