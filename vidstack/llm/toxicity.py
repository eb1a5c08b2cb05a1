"""Toxicity by class-conditional Kneser-Ney models of words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from vidstack.llm.tables import about, column, held_out, read
from vidstack.llm.word_prefixes import Ratios, evidence, parts, prefixes

TEXTS_AT_ONCE = 500

# Brings the parts of the evidence to a common size.
SCALE = np.array([1.0, 3.0, 1.0])


def counted(labelled: DataFrame) -> DataFrame:
    """How often each word beginning occurs in ordinary and in toxic texts: ``prefix``, ``before``, ``ordinary``, ``toxic``.

    Beginnings are hashes of PREFIX_BITS bits, which bounds their number.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                keys = [np.empty(0, np.int64)]
                for text, toxic in zip(*(batch[name].slice(start, TEXTS_AT_ONCE).to_pylist() for name in ("text", "toxic"))):
                    for part in parts(text or ""):
                        found, before, _ = prefixes(part)
                        keys.append(found.astype(np.int64) << 33 | before.astype(np.int64) << 1 | toxic)
                found, counts = np.unique(np.concatenate(keys), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array((found >> 33).astype(np.int32)), pa.array((found >> 1).astype(np.int32)),
                                                  pa.array(np.where(found & 1, 0, counts)), pa.array(np.where(found & 1, counts, 0))],
                                                 ["prefix", "before", "ordinary", "toxic"])

    return (labelled.select("text", "toxic").mapInArrow(count, "prefix int, before int, ordinary bigint, toxic bigint")
            .groupBy("prefix").agg(F.min("before").alias("before"), F.sum("ordinary").cast("int").alias("ordinary"), F.sum("toxic").cast("int").alias("toxic")))


def logistic(features: np.ndarray, labels: np.ndarray, steps: int = 50, penalty: float = 0.01) -> np.ndarray:
    """Weights and a final constant, by Newton's method with a small quadratic penalty on the weights."""
    x = np.c_[features, np.ones(len(features))]
    weights = np.zeros(x.shape[1])
    ridge = np.diag([*[penalty] * features.shape[1], 1e-6])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (labels - chance) - ridge @ weights
        curve = (x * (chance * (1 - chance))[:, None]).T @ x + ridge
        weights += np.linalg.solve(curve, slope)
    return weights


class ToxicityModel:
    """The broadcast tables of log ratios (32 MB) and the weights that turn evidence into a chance."""

    def __init__(self, ratios: Broadcast, weights: np.ndarray):
        self.ratios, self.weights = ratios, weights

    def score(self, text: Column) -> Column:
        """A text's chance of being toxic, 0 to 1; NULL counts as empty."""
        ratios, weights = self.ratios, self.weights

        @F.arrow_udf("double")
        def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                found = np.array([evidence(text, ratios.value) for text in texts.to_pylist()]).reshape(-1, 3)
                line = found * SCALE @ weights[:-1] + weights[-1]
                yield pa.array(1 / (1 + np.exp(-np.clip(line, -30, 30))))

        return of(text)


def fit(documents: DataFrame, labels: DataFrame, most: int = 200_000) -> ToxicityModel:
    """Learn from labelled documents that aren't held out.

    At most about ``most`` of them are used, chosen by a hash of their id; their
    ids are what the join sends to every task.  Three quarters are counted, the
    last quarter weighs the evidence.  NULL labels teach nothing, and a document
    with several labels is toxic if one says so.  With one class or none among
    the labels every text gets that class's share as its score (0 without labels).
    """
    known = (labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull())
             .groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic")))
    chosen = about(known, most, F.col("doc_id"), known.count())
    labelled = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    weighs = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 4
    counts = counted(labelled.where(~weighs)).toArrow()
    prefix, before, ordinary, toxic = (counts[name].to_numpy() for name in ("prefix", "before", "ordinary", "toxic"))
    shared = documents.sparkSession.sparkContext.broadcast(Ratios(prefix, before, (ordinary, toxic)))

    @F.arrow_udf("array<double>")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([list(evidence(text, shared.value)) for text in texts.to_pylist()], pa.list_(pa.float64()))

    rows = labelled.where(weighs).select(of("text").alias("evidence"), "toxic").toArrow().to_pydict()
    found, classes = np.array(rows["evidence"]).reshape(-1, 3) * SCALE, np.array(rows["toxic"], float)
    if 0 < classes.sum() < len(classes):
        return ToxicityModel(shared, logistic(found, classes))
    return ToxicityModel(shared, np.array([0, 0, 0, 30.0 if classes.any() else -30.0]))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is toxic, learnt from four fifths of the labelled ones."""
    documents = read(spark, root, "documents")
    model = fit(documents, read(spark, root, "labels"))
    return (documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def without_toxic(documents: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents whose score is under ``least``, with all their columns.

    ``documents`` needs ``doc_id`` and ``text``; texts that are NULL or empty
    are judged like any other.
    """
    model = fit(documents, labels)
    return documents.where(model.score(column(documents, "text")) < least)
