"""From raw documents to packed training sequences.

Each stage gets the documents that the one before it kept, as a stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hromada.llm import decontamination, language_id, near_duplicates, packing, personal_data
from hromada.session import stored


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts that resemble a language of the corpus."""
    return language_id.keep_known_languages(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no passage of the benchmark."""
    return decontamination.without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def personal_data_masked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with marks in place of personal data."""
    return personal_data.mask_personal_data(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of all documents, placed in sequences."""
    return packing.pack_sequences(docs)


STAGES = [
    ("language identification", known_languages),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", free_of_benchmarks),
    ("personal data", personal_data_masked),
    ("sequence packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
