"""Toxicity: held-out quality, neutral mentions of groups, odd rows."""

import numpy as np
from pyspark.sql import functions as F

from hromada.llm.toxicity import (
    document_toxicity, features, fit_toxicity, fit_weights, group_swaps, score_toxicity)


def test_held_out_quality(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = document_toxicity(spark, folder).join(labels, "doc_id").where("held_out").collect()
    score, toxic = np.array([r.score for r in rows]), np.array([r.toxic for r in rows])
    above = (score[toxic == 1][:, None] > score[toxic == 0]).mean()
    wrong = np.mean([r.predicted != r.toxic for r in rows])
    assert above > 0.97 and wrong < 0.02, (above, wrong)


def test_words_with_one_stem_are_counted():
    assert features({"cat", "walking", "walkie"}) == {"cat", "walking", "walkie", "walki-", "walki-2"}


def test_swaps_keep_neutral_mentions_low():
    # Sentences made up for the test: group terms mostly occur in insults here.
    toxic = [{"muslims", "are", "stupid"}, {"jews", "are", "stupid"}, {"women", "are", "stupid"}] * 20
    clean = [{"the", "sky", "is", "blue"}, {"trees", "are", "green"}] * 30
    labels = np.array([1.0] * len(toxic) + [0.0] * len(clean))
    texts = [features(t) for t in toxic + clean]
    swaps = [s for t in toxic + clean for s in group_swaps(t)]
    vocabulary = sorted(set().union(*texts, *[gained for _, gained in swaps]))
    plain = fit_weights(texts, labels, swaps, vocabulary, swap_penalty=0)
    fair = fit_weights(texts, labels, swaps, vocabulary)
    one, other = ["muslims are green"], ["hindus are green"]
    assert fair.score(one)[0] < 0.8 * plain.score(one)[0]
    assert abs(fair.score(one)[0] - fair.score(other)[0]) < 0.1 * abs(plain.score(one)[0] - plain.score(other)[0])
    assert fair.score(["they are stupid"])[0] > 0.5


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 1), (2, "", 1), (3, "bad " * 50000, 1), (3, "bad", 1)],
                                 "doc_id long, text string, toxic int")
    none = docs.select("doc_id", F.lit(None).cast("int").alias("toxic"))
    got = score_toxicity(docs, fit_toxicity(docs, none)).collect()
    assert [r.score for r in got] == [0.5] * 4
    one = docs.select("doc_id", F.lit(1).alias("toxic"))
    assert all(r.score > 0.5 for r in score_toxicity(docs, fit_toxicity(docs, one)).collect())
    assert score_toxicity(docs.limit(0), fit_toxicity(docs, one)).count() == 0
