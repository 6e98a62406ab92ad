"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and works on all documents that the stage before it
kept. ``run`` applies them to the ``documents`` table and stores what each one returns, so that a
lost executor repeats a part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.llm.language import drop_unknown_language
from kestrel.llm.near_duplicates import drop_near_duplicates
from kestrel.llm.packing import pack_texts
from kestrel.llm.quality import drop_low_quality
from kestrel.llm.storage import stored
from kestrel.llm.surrogates import hide_personal_data


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the corpus has labelled examples of."""
    return drop_unknown_language(docs)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules together find good."""
    return drop_low_quality(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return drop_near_duplicates(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with surrogates for personal data and secrets."""
    return hide_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's tokens lie in the training sequences."""
    return pack_texts(docs)


STAGES = [
    ("language", identify_language),
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
