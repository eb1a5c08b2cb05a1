"""Fitted models stored as small Parquet parameter tables.

A scaler is (feature, mean, std); cluster centres are (cluster, label,
centroid); a sentiment model is its vocabulary and its log-parameter table.
Parameter tables are tiny, so they are written and read like any table.  A
model folder is written once; saving into an existing one fails rather than
replacing it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCALER_SCHEMA = "position int, feature string, mean double, std double"
CENTRES_SCHEMA = "cluster int, label string, centroid array<double>"
VOCABULARY_SCHEMA = "term string, df bigint, index int"
PARAMS_SCHEMA = "label int, term string, log_value double"


def save_scaler(spark: SparkSession, path: str, scaler: list[tuple[str, float, float]]) -> None:
    rows = [(i, f, m, s) for i, (f, m, s) in enumerate(scaler)]
    spark.createDataFrame(rows, SCALER_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(f"{path}/scaler")


def load_scaler(spark: SparkSession, path: str) -> list[tuple[str, float, float]]:
    rows = spark.read.schema(SCALER_SCHEMA).parquet(f"{path}/scaler").orderBy("position").collect()
    return [(r["feature"], r["mean"], r["std"]) for r in rows]


def save_centres(spark: SparkSession, path: str, centres: list[list[float]], labels: list[str | None]) -> None:
    rows = [(i, labels[i], [float(v) for v in c]) for i, c in enumerate(centres)]
    spark.createDataFrame(rows, CENTRES_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(f"{path}/centres")


def load_centres(spark: SparkSession, path: str) -> tuple[list[list[float]], list[str | None]]:
    rows = spark.read.schema(CENTRES_SCHEMA).parquet(f"{path}/centres").orderBy("cluster").collect()
    return [list(r["centroid"]) for r in rows], [r["label"] for r in rows]


def save_sentiment_model(path: str, vocabulary: DataFrame, params: DataFrame) -> None:
    vocabulary.write.mode("errorifexists").parquet(f"{path}/vocabulary")
    params.write.mode("errorifexists").parquet(f"{path}/params")


def load_sentiment_model(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    return (spark.read.schema(VOCABULARY_SCHEMA).parquet(f"{path}/vocabulary"),
            spark.read.schema(PARAMS_SCHEMA).parquet(f"{path}/params"))
