"""Token counts of flat files against splitting the whole file."""

import numpy as np
import pytest

from hromada.llm.token_files import document_tokens


def _plain(ids, end):
    rows, start = [], 0
    for i, x in enumerate(ids):
        if x == end:
            rows.append((len(rows), start, i - start, True))
            start = i + 1
    if start < len(ids):
        rows.append((len(rows), start, len(ids) - start, False))
    return rows


def test_documents_across_blocks(spark, scratch):
    rng = np.random.default_rng(3)
    contents = {"mixed": rng.integers(0, 9, 5000), "long": np.append(rng.integers(0, 8, 4000), [8, 8, 1]),
                "open": np.ones(100), "ends": np.full(50, 8), "empty": np.empty(0)}
    for name, ids in contents.items():
        ids.astype("<u2").tofile(f"{scratch}/{name}.bin")
    files = spark.read.format("binaryFile").load(scratch)
    got = {}
    for r in document_tokens(files, end_id=8, block_tokens=64).collect():
        got.setdefault(r.path.split("/")[-1][:-4], []).append((r.document, r.start, r.n_tokens, r.complete))
    assert {k: sorted(v) for k, v in got.items()} == {k: _plain(v, 8) for k, v in contents.items() if len(v)}
    assert document_tokens(files.limit(0), end_id=8).count() == 0


def test_half_an_id_is_an_error(spark, scratch):
    with open(f"{scratch}/odd.bin", "wb") as out:
        out.write(b"abc")
    with pytest.raises(Exception, match="no whole number"):
        document_tokens(spark.read.format("binaryFile").load(scratch), end_id=8).count()
