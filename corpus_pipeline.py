"""A training corpus from raw documents: filtered, without near-duplicates, and packed.

Each stage takes (spark, docs, root) and returns a DataFrame; ``run`` writes it
and hands the re-read table to the next stage.  ``root`` is the folder of the
tables, of which the toxicity stage reads the labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vidstack.llm import packing, quality, simhash, toxicity
from vidstack.llm.tables import read, written


def toxic_filter(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    return toxicity.without_toxic(docs, read(spark, root, "labels"))


def quality_filter(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return quality.good_documents(docs)


def near_duplicate_filter(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Where every piece of the remaining documents stands in the training sequences."""
    return packing.pack_table(docs)


STAGES = [
    ("toxicity", toxic_filter),
    ("quality_rules", quality_filter),
    ("near_duplicates", near_duplicate_filter),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents in ``root``."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name)
    return docs
