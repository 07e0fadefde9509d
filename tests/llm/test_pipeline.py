"""The whole corpus pipeline on the test documents and a few made up here."""

from pyspark.sql import functions as F

import corpus_pipeline
from hromada.llm.decontamination import contamination


def test_run_applies_every_stage(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    clean = docs.join(contamination(docs, items).where("not contaminated and n_words between 100 and 500"), "doc_id", "left_semi")
    model = clean.where("lang is not null").orderBy("doc_id").first()
    passage = items.where("length(text) > 80").orderBy("item_id").first().text
    # Made up for the test: a copy, a text with a benchmark passage, one in an unknown script, two without text.
    extra = [(9_000_001, model.text), (9_000_002, f"{model.text[:400]} {passage} {model.text[-400:]}"),
             (9_000_003, "Съешь же ещё этих мягких французских булок, да выпей чаю. " * 20), (9_000_004, None), (9_000_005, "")]
    added = spark.createDataFrame(extra, "doc_id long, text string").withColumns(
        {"lang": F.lit(None), "source": F.lit("made-up"), "n_chars": F.length("text")})
    whole = docs.unionByName(added.select(*[F.col(c).cast(docs.schema[c].dataType) for c in docs.columns]))
    whole.write.parquet(f"{scratch}/documents.parquet")
    items.write.parquet(f"{scratch}/benchmark.parquet")

    rows = corpus_pipeline.run(spark, scratch).collect()
    kept = {r.doc_id for r in rows}
    assert len(kept & {model.doc_id, 9_000_001}) <= 1
    assert 9_000_002 not in kept and 9_000_003 not in kept
    dirty = {r.doc_id for r in contamination(docs, items).where("contaminated").collect()}
    assert dirty and not kept & dirty
    assert len(kept) > docs.count() / 2
    for doc_id in kept:
        at = 0
        for r in sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece):
            assert r.start == at and len(r.ids) == r.length
            at += r.length
