"""A toxicity classifier that does not react to the mention of a group.

Logistic regression over the presence of words and word stems; how many different
words share a stem counts too, which covers languages that build insults by
derivation. For every labelled text that names a group of people, the same text with another group of the same sort is
made up, and the fit is penalised for each change of score between the two. So
the weight goes to what is said, not to whom it mentions.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hromada.llm.common import id_remainder, small_batches
from hromada.operators.dims import bounded_broadcast
from hromada.session import stored

WORD = re.compile(r"\w+")
# Terms of one row can stand for each other in a sentence.
IDENTITY_TERMS = (
    ("women", "men", "frauen", "männer", "femmes", "hommes", "mujeres", "hombres"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "arab"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("old", "young", "elderly", "disabled"),
)
# Labelled texts the fit uses, and features it weighs. Both bound the driver's memory.
SAMPLE_TEXTS = 20_000
VOCABULARY = 1000
MIN_TEXTS = 5
# Letters of a stem, and the numbers of different words with one stem that are told apart.
STEM = 5
STEM_COUNTS = (2, 4, 8)


def text_words(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


def features(words: set[str]) -> set[str]:
    """The words, the stems of longer ones (as ``stem-``), and a mark such as ``stem-2``
    where at least so many different words share a stem."""
    stems = Counter(f"{w[:STEM]}-" for w in words if len(w) > STEM)
    return words | stems.keys() | {f"{s}{k}" for s, n in stems.items() for k in STEM_COUNTS if n >= k}


def group_swaps(words: set[str]) -> list[tuple[list[str], list[str]]]:
    """What a text loses and gains in features when it names another group: one
    pair for each identity term in it and each term that can take its place."""
    own, changes = features(words), []
    for terms in IDENTITY_TERMS:
        for term in words.intersection(terms):
            for other in terms:
                if other != term:
                    swapped = features(words - {term} | {other})
                    changes.append((sorted(own - swapped), sorted(swapped - own)))
    return changes


@dataclass
class ToxicityModel:
    """The weight of each feature that matters, and the score of a text with none."""

    weights: dict[str, float]
    bias: float

    def score(self, texts: list[str | None]) -> np.ndarray:
        known = self.weights.keys()
        logits = [self.bias + sum(self.weights[w] for w in sorted(known & features(text_words(t)))) for t in texts]
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def fit_weights(
    texts: list[set[str]], toxic: np.ndarray, swaps: list[tuple[list[str], list[str]]], vocabulary: list[str],
    swap_penalty: float = 10.0, ridge: float = 1.0
) -> ToxicityModel:
    """Fit on the features of each text; ``swap_penalty`` weighs the changes of score
    that ``swaps`` of the named group cause."""
    column = {w: i for i, w in enumerate(vocabulary)}
    has = np.zeros((len(texts), len(vocabulary) + 1), np.float32)
    has[:, -1] = 1
    for row, found in enumerate(texts):
        has[row, [column[w] for w in found if w in column]] = 1
    weights = np.zeros(has.shape[1])
    weights[-1] = np.log((toxic.sum() + 0.5) / (len(toxic) - toxic.sum() + 0.5))
    penalty = ridge * np.eye(len(weights))
    penalty[-1, -1] = 1e-3
    for lost, gained in swaps:
        change = {column[w]: sign for sign, names in ((-1, lost), (1, gained)) for w in names if w in column}
        signs = np.array(list(change.values()), float)
        penalty[np.ix_(list(change), list(change))] += swap_penalty * np.outer(signs, signs)
    for _ in range(25):  # Newton steps
        p = 1 / (1 + np.exp(-np.clip(has @ weights, -30, 30)))
        slope = has.T @ (p - toxic) + penalty @ weights
        curve = has.T @ (has * (p * (1 - p))[:, None].astype(np.float32)) + penalty
        step = np.linalg.solve(curve, slope)
        weights = weights - step / max(1.0, np.abs(step).max() / 2)
        if np.abs(step).max() < 1e-4:
            break
    return ToxicityModel({w: float(weights[i]) for w, i in column.items() if abs(weights[i]) > 1e-6},
                         float(weights[-1]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_TEXTS,
                 vocabulary_size: int = VOCABULARY) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id``, ``toxic``) and the ``text`` of their documents.

    About ``sample`` labelled texts are used, chosen by a hash of their id. The model weighs
    the ``vocabulary_size`` features that tell toxic texts apart best, and all identity
    terms. Labels that are NULL or have no document teach nothing, a document labelled
    twice counts twice, and without labels every score is 0.5.
    """
    small_batches(docs.sparkSession)
    known = labels.where("toxic is not null and doc_id is not null")
    share = min(1.0, sample / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003).select("doc_id", "toxic")
    texts = docs.select("doc_id", "text").join(bounded_broadcast(chosen), "doc_id")

    def describe(frames):
        for frame in frames:
            words = [text_words(t) for t in frame["text"]]
            yield pd.DataFrame({"toxic": frame["toxic"].astype(int), "found": [sorted(features(w)) for w in words],
                                "swaps": [[{"lost": a, "gained": b} for a, b in group_swaps(w)] for w in words]})

    seen = stored(texts.select("toxic", "text").mapInPandas(
        describe, "toxic int, found array<string>, swaps array<struct<lost:array<string>,gained:array<string>>>"),
        "labelled-features")
    n, n_toxic = seen.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not n:
        return ToxicityModel({}, 0.0)
    rate = n_toxic / n
    counts = seen.select("toxic", F.explode("found").alias("feature")).groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("toxic")).where(F.col("n") >= MIN_TEXTS)
    # How far the share of toxic texts among those with the feature is from the usual.
    surprise = F.abs(F.col("toxic") - rate * F.col("n")) / F.sqrt("n")
    top = {r.feature for r in counts.orderBy(surprise.desc(), "feature").limit(vocabulary_size).collect()}
    vocabulary = sorted(top.union(*[features({t}) for terms in IDENTITY_TERMS for t in terms]))
    only = F.array(*[F.lit(w) for w in vocabulary])
    rows = seen.select("toxic", F.array_intersect("found", only).alias("found"), "swaps").collect()  # the sample
    return fit_weights([set(r.found) for r in rows], np.array([r.toxic for r in rows], float),
                       [(s.lost, s.gained) for r in rows for s in r.swaps], vocabulary)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of the whole text of every row; NULL and
    empty texts get the score of a text without telling words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(text.tolist()))

    return docs.select("doc_id", score("text").alias("score"))


def document_toxicity(spark, folder: str) -> DataFrame:
    """Toxicity scores of all documents of a table folder. A fifth of the documents,
    marked ``held_out``, is never learnt from."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = id_remainder("doc_id", 5) == 0
    scored = score_toxicity(docs, fit_toxicity(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
