"""Language identification by the nearest of several centroids per language.

A text is a normalised TF-IDF vector of its letter n-grams. Each language has a few
centroids, found by clustering sample texts, so that its different registers keep
their own centre. The nearest centroid by cosine gives the language; a text that is
further from it than texts of its length ever are is rejected.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hromada.llm.common import fresh_name, id_remainder, small_batches
from hromada.operators.dims import bounded_broadcast
from hromada.session import stored

UNDETERMINED = "und"
DIMENSIONS = 4096
GRAM_SIZES = (1, 2, 3)
NOT_LETTERS = re.compile(r"[\W\d_]+")
# Labelled texts per language that the centroids are fitted on.
SAMPLE_PER_LANGUAGE = 500
CLUSTERS = 3
# A text is rejected below this share of the lowest similarity of sample texts.
REJECT_SHARE = 0.5
RESULT = "lang_pred string, score double, rejected boolean"


def gram_counts(texts: list[str | None]) -> np.ndarray:
    """One row per text: hashed counts of its letter n-grams, within and across words."""
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    for row, text in enumerate(texts):
        letters = NOT_LETTERS.sub(" ", (text or "").lower()).strip()
        if not letters:
            continue
        codes = np.frombuffer(f" {letters} ".encode("utf-32-le"), np.uint32)
        grams = np.zeros(len(codes), np.uint32)
        for size in range(1, max(GRAM_SIZES) + 1):
            grams = (grams[: len(codes) - size + 1] * np.uint32(0x01000193)) ^ (
                codes[size - 1:] * np.uint32(0x9E3779B1))
            if size in GRAM_SIZES:
                slots = (grams * np.uint32(0x85EBCA6B)) >> np.uint32(32 - DIMENSIONS.bit_length() + 1)
                out[row] += np.bincount(slots, minlength=DIMENSIONS)
    return out


def _unit(rows: np.ndarray) -> np.ndarray:
    norm = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(norm > 0, norm, 1)


def vectors(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return _unit(np.log1p(counts) * weights)


def _length_class(counts: np.ndarray) -> np.ndarray:
    """Texts of similar length: the power of two of their number of n-grams."""
    return np.log2(np.maximum(counts.sum(axis=1), 1)).astype(int).clip(0, 20)


def cluster(rows: np.ndarray, k: int, rounds: int = 15) -> np.ndarray:
    """Spherical k-means, starting from rows far from each other."""
    centres = rows[:1]
    while len(centres) < min(k, len(rows)):
        centres = np.vstack([centres, rows[(rows @ centres.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        nearest = (rows @ centres.T).argmax(axis=1)
        centres = _unit(np.array([rows[nearest == i].sum(axis=0) if (nearest == i).any() else c
                                  for i, c in enumerate(centres)]))
    return centres


@dataclass
class LanguageModel:
    """``centroids`` and, per centroid row, its language; ``limits`` by length class."""

    languages: list[str]
    centroids: np.ndarray
    weights: np.ndarray
    limits: np.ndarray

    def predict(self, texts: list[str | None]) -> pd.DataFrame:
        names, scores, rejected = [], [], []
        for first in range(0, len(texts), 256):
            part = texts[first:first + 256]
            counts = gram_counts(part)
            # Signs such as "½" count as parts of words but are no letters.
            empty = np.array([not any(map(str.isalpha, t or "")) for t in part])
            if self.languages:
                cosine = vectors(counts, self.weights) @ self.centroids.T
                best = cosine.argmax(axis=1)
                score = cosine.max(axis=1).clip(0, 1)
                far = score < self.limits[_length_class(counts)]
                found = [UNDETERMINED if e else self.languages[i] for i, e in zip(best, empty)]
            else:
                score, far, found = np.zeros(len(counts)), empty, [UNDETERMINED] * len(counts)
            names += found
            scores += np.where(empty, 0.0, score).tolist()
            rejected += (far | empty).tolist()
        return pd.DataFrame({"lang_pred": names, "score": scores, "rejected": rejected})


def fit_languages(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of the rows of ``docs`` that have both.

    About ``per_language`` texts of each language are used, chosen by a hash of
    their id. Without labelled rows the model knows no language, calls every text
    undetermined and rejects only texts without letters.
    """
    small_batches(docs.sparkSession)
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    share = labelled.groupBy("lang").agg(F.least(F.lit(1.0), per_language / F.count(F.lit(1))).alias("share"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    sample = stored(labelled.select("doc_id", "lang", "text").join(bounded_broadcast(share), "lang")
                    .where(place < F.col("share")).select("lang", "text"), "language-sample")

    def presence(frames):
        seen, n = np.zeros(DIMENSIONS, np.int64), 0
        for frame in frames:
            seen += (gram_counts(frame["text"].tolist()) > 0).sum(axis=0)
            n += len(frame)
        yield pd.DataFrame({"slot": np.arange(DIMENSIONS + 1), "n": np.append(seen, n)})

    counted = sample.select("text").mapInPandas(presence, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    seen = np.zeros(DIMENSIONS + 1)
    for r in counted.collect():  # one row per dimension
        seen[r.slot] = r.n
    weights = (np.log((1 + seen[-1]) / (1 + seen[:-1])) + 0.05).astype(np.float32)

    def fit(frame: pd.DataFrame) -> pd.DataFrame:
        texts = frame["text"].tolist()
        centres = cluster(vectors(gram_counts(texts), weights), CLUSTERS)
        # Beginnings of the texts show how similar short texts are to their own language.
        lowest = np.full(21, np.inf)
        for size in [2**k for k in range(3, 18)]:
            parts = gram_counts([t[:size] for t in texts if len(t) >= size or size == 8])
            if len(parts):
                near = (vectors(parts, weights) @ centres.T).max(axis=1)
                np.minimum.at(lowest, _length_class(parts), near)
        return pd.DataFrame({"lang": frame["lang"][0], "centroid": list(centres), "lowest": [lowest] * len(centres)})

    fitted = sample.groupBy("lang").applyInPandas(
        fit, "lang string, centroid array<float>, lowest array<double>").collect()  # a few rows per language
    if not fitted:
        return LanguageModel([], np.empty((0, DIMENSIONS)), weights, np.zeros(21))
    fitted.sort(key=lambda r: (r.lang, r.centroid))
    lowest = np.min([r.lowest for r in fitted], axis=0)
    # Texts longer than any sample are held to the limit of the longest samples.
    limits = pd.Series(np.where(np.isfinite(lowest), lowest, np.nan)).ffill().fillna(0).to_numpy()
    return LanguageModel([r.lang for r in fitted], np.array([r.centroid for r in fitted], np.float32), weights,
                         limits * REJECT_SHARE)


def _identify(docs: DataFrame, model: LanguageModel, column: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(RESULT)
    def predict(text: pd.Series) -> pd.DataFrame:
        return shared.value.predict(text.tolist())

    return docs.withColumn(column, predict("text"))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected`` per row.

    A NULL text or one without letters is ``und`` with score 0 and rejected.
    """
    return _identify(docs.select("doc_id", "text"), model, "found").select("doc_id", "found.*")


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """``docs`` without the texts that the model learnt from them rejects."""
    small_batches(docs.sparkSession)
    column = fresh_name(docs, "found")
    found = _identify(docs, fit_languages(docs), column)
    return found.where(~F.col(column)["rejected"]).drop(column)


def document_languages(spark, folder: str) -> DataFrame:
    """The predicted language of all documents of a table folder. A quarter of the
    documents, marked ``held_out``, is never learnt from."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = id_remainder("doc_id", 4) == 2
    found = identify_languages(docs, fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
