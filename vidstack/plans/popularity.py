"""Popularity jobs: scaling, offline k-means fits, scoring, silhouette and the
data behind the cluster charts."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidstack.functions.dates import DEFAULT_AS_OF
from vidstack.functions.labels import NOT_POPULAR, POPULAR
from vidstack.operators import clustering as ops
from vidstack.operators.features import (
    CLEAN_FEATURES, POPULARITY_FEATURES, apply_scaler, clean_dataset, complete, fit_scaler,
    popularity_features, standardize as standardize_op,
)
from vidstack.operators.snapshots import latest_snapshot
from vidstack.operators.warehouse import write_back_popularity as write_back_op
from vidstack.session import checkpoint_root, scratch_path
from vidstack.sources import models
from vidstack.sources.files import read_csv, write_csv
from vidstack.sources.tables import CLEAN_DATASET, VIDEO_STATS, Tables
from vidstack.sources.warehouse import Warehouse, side_table

log = logging.getLogger(__name__)


def standardize(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Z-scores of the four popularity features of each video's latest snapshot."""
    t = Tables(spark, root)
    feats = popularity_features(latest_snapshot(t.video_stats, ["total_views", "total_likes"]), t.videos, as_of)
    return standardize_op(feats, POPULARITY_FEATURES, ["video_id"])


def _clean_points(spark: SparkSession, root: str, feature_names: list[str], as_of: dt.datetime) -> DataFrame:
    clean = clean_dataset(Tables(spark, root).raw_metadata, as_of)
    keyed = clean.withColumn("_row", F.xxhash64(*clean.columns))
    return complete(keyed, feature_names)


def _fit_clean(spark: SparkSession, root: str, feature_names: list[str], model_dir: str | None,
               as_of: dt.datetime, year_feature: str | None) -> tuple[DataFrame, list[str | None], list[list[float]]]:
    rows = _clean_points(spark, root, feature_names, as_of)
    scaler = fit_scaler(rows, feature_names)
    scaled = apply_scaler(rows, scaler, ["_row"])
    centres = ops.fit_kmeans(scaled, feature_names, "_row")
    if year_feature:
        popular = ops.popular_index(centres, feature_names.index(year_feature))
        labels = [POPULAR if i == popular else NOT_POPULAR for i in range(len(centres))]
    else:
        labels = [None] * len(centres)
    target = model_dir or scratch_path(spark, "kmeans-model")
    models.save_scaler(spark, target, scaler)
    models.save_centres(spark, target, centres, labels)
    # Score with the reloaded parameters, so the saved model is what labels.
    scaler, (centres, labels) = models.load_scaler(spark, target), models.load_centres(spark, target)
    assigned = apply_scaler(rows, scaler, ["_row"]).withColumn(
        "cluster", ops.nearest_centre(feature_names, centres))
    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    return sizes, labels, centres


def kmeans_fit_twelve(spark: SparkSession, root: str, model_dir: str | None = None,
                      as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Two clusters of the clean table on twelve standardized features."""
    sizes, _, centres = _fit_clean(spark, root, CLEAN_FEATURES, model_dir, as_of, None)
    centre_df = spark.createDataFrame([(i, c) for i, c in enumerate(centres)], "cluster int, centroid array<double>")
    return centre_df.join(sizes, "cluster", "left").select(
        "cluster", F.coalesce("size", F.lit(0)).cast("bigint").alias("size"), "centroid")


FOUR_CLEAN = ["likes_to_views", "title_length", "days_since_published", "published_Year"]


def kmeans_fit_four(spark: SparkSession, root: str, model_dir: str | None = None,
                    as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Two clusters on the four popularity features; the later-year centre is Popular."""
    sizes, labels, centres = _fit_clean(spark, root, FOUR_CLEAN, model_dir, as_of, "published_Year")
    centre_df = spark.createDataFrame([(i, labels[i], c) for i, c in enumerate(centres)],
                                      "cluster int, label string, centroid array<double>")
    return centre_df.join(sizes, "cluster", "left").select(
        "label", F.coalesce("size", F.lit(0)).cast("bigint").alias("size"), "centroid")


def _grouped(rows: DataFrame, features: list[str], model_dir: str) -> tuple[DataFrame, float | None]:
    """Rows with their standardized ``features`` as ``z_...``, ``cluster`` and ``popularity_score``, by a model that is
    saved and read again, and the silhouette of the grouping."""
    spark = rows.sparkSession
    scaler = fit_scaler(rows, features)
    centres = ops.fit_kmeans(apply_scaler(rows, scaler, ["_row"]), features, "_row")
    popular = ops.popular_index(centres, features.index("published_Year"))
    models.save_scaler(spark, model_dir, scaler)
    models.save_centres(spark, model_dir, centres, [POPULAR if i == popular else NOT_POPULAR for i in range(len(centres))])
    scaler, (centres, labels) = models.load_scaler(spark, model_dir), models.load_centres(spark, model_dir)
    scaled = apply_scaler(rows, scaler, ["title", "_row"]).withColumn("cluster", ops.nearest_centre(features, centres))
    found = scaled.withColumn("popularity_score", F.element_at(F.array(*map(F.lit, labels)), F.col("cluster") + 1))
    points = found.select(F.col("_row").alias("id"), F.col("cluster").cast("int").alias("cluster"), *features)
    return found, ops.approx_silhouette(points, features).first()["silhouette"]


def train_popularity_model(spark: SparkSession, root: str, out: str | None = None,
                           as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Clean the export, group it on twelve and on four features, and label it by the four.

    Writes below ``out``: ``clean`` and ``labelled`` (CSV), ``model`` and
    ``model_twelve`` (scaler and centres) and ``comparison``, the silhouette of
    both groupings, each on its own standardized features.
    """
    target = out or scratch_path(spark, "popularity-model")
    write_csv(clean_dataset(Tables(spark, root).raw_metadata, as_of), f"{target}/clean")
    clean = side_table(spark, "clean", read_csv(spark, f"{target}/clean", CLEAN_DATASET).withColumn("_row", F.monotonically_increasing_id()))
    four = complete(clean, FOUR_CLEAN)
    if four.isEmpty():
        schema = ", ".join(["title string", *(f"{name} double" for name in FOUR_CLEAN), "popularity_score string"])
        labelled, scores = spark.createDataFrame([], schema), []
    else:
        labelled, score = _grouped(four, FOUR_CLEAN, f"{target}/model")
        twelve = complete(clean, CLEAN_FEATURES)
        scores = [(len(FOUR_CLEAN), score), *([] if twelve.isEmpty() else [
            (len(CLEAN_FEATURES), _grouped(twelve, CLEAN_FEATURES, f"{target}/model_twelve")[1])])]
    side_table(spark, "comparison", spark.createDataFrame(scores, "features int, silhouette double"), f"{target}/comparison")
    log.info("silhouette by number of features: %s", scores)
    write_csv(labelled.select("title", *FOUR_CLEAN, "popularity_score"), f"{target}/labelled")
    return read_csv(spark, f"{target}/labelled", labelled.select("title", *FOUR_CLEAN, "popularity_score").schema)


def labelled_facts(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every fact with a video, its features and popularity label, checkpointed
    so the downstream summaries do not refit the model."""
    t = Tables(spark, root)
    labelled, _ = ops.score_popularity(t.video_stats, t.videos, as_of)
    checkpoint_root(spark)
    return labelled.checkpoint(eager=True)


def fact_labels(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The label of every fact with a video, checkpointed without the features behind it."""
    t = Tables(spark, root)
    labelled, _ = ops.score_popularity(t.video_stats, t.videos, as_of)
    checkpoint_root(spark)
    return labelled.select("video_statistics_id", "video_id", "deploy_id",
                           F.col("popularity_label").alias("popularity_score")).checkpoint(eager=True)


def _write_back(spark: SparkSession, root: str, labels: DataFrame, warehouse_root: str | None) -> DataFrame:
    """Rewrite the fact table with the labels as a new warehouse version."""
    wh = Warehouse(spark, warehouse_root or scratch_path(spark, "warehouse"))
    facts = wh.read("video_stats", VIDEO_STATS) if wh.exists("video_stats") else Tables(spark, root).video_stats
    return wh.write_version("video_stats", write_back_op(facts, labels), ["deploy_id"])


def score_popularity(spark: SparkSession, root: str, warehouse_root: str | None = None,
                     as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Popular / Not Popular per fact; the labels are written back into a new
    version of the fact table (newest run's label per video on all its facts)."""
    labels = fact_labels(spark, root, as_of)
    _write_back(spark, root, labels, warehouse_root)
    return labels.drop("deploy_id")


def kmeans_centroids(spark: SparkSession, root: str) -> DataFrame:
    return ops.centroids_in_units(labelled_facts(spark, root))


def _points(labelled: DataFrame) -> DataFrame:
    rows = labelled.where(F.col("popularity_label").isNotNull())
    return rows.select(F.col("video_statistics_id").alias("id"), F.col("cluster").cast("int"),
                       *[F.col(f"z_{f}").alias(f) for f in POPULARITY_FEATURES])


def silhouette(spark: SparkSession, root: str) -> DataFrame:
    return ops.silhouette(_points(labelled_facts(spark, root)), POPULARITY_FEATURES)


def approx_silhouette(spark: SparkSession, root: str) -> DataFrame:
    return ops.approx_silhouette(_points(labelled_facts(spark, root)), POPULARITY_FEATURES)


def cluster_histograms(spark: SparkSession, root: str, bins: int = 20) -> DataFrame:
    return ops.cluster_histograms(labelled_facts(spark, root), bins)


def cluster_box_stats(spark: SparkSession, root: str) -> DataFrame:
    return ops.cluster_box_stats(labelled_facts(spark, root))


def feature_pair_density(spark: SparkSession, root: str, bins: int = 50) -> DataFrame:
    return ops.feature_pair_density(labelled_facts(spark, root), bins)


def write_back_popularity(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """Store each video's newest label on all its facts, as a new fact-table version."""
    updated = _write_back(spark, root, fact_labels(spark, root), warehouse_root)
    return updated.select("video_statistics_id", "video_id", "deploy_id", "popularity_score")


# Reference SQL (DuckDB dialect, tables registered as views by name) for the
# scaling job; the clustering jobs have no fixed output to state.

STANDARDIZE_SQL = """
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY deploy_id DESC,
                                                   video_statistics_id DESC) AS rn FROM video_stats) WHERE rn = 1),
f AS (
  SELECT l.video_id,
         CASE WHEN l.total_views <> 0 THEN l.total_likes / l.total_views END AS likes_to_views,
         CAST(length(v.title) AS DOUBLE) AS title_length,
         CAST(CASE WHEN d = 0 THEN 1 ELSE d END AS DOUBLE) AS days_since_published,
         CAST(year(v.published_date) AS DOUBLE) AS published_year
  FROM latest l JOIN videos v ON v.video_id = l.video_id,
  LATERAL (SELECT CAST(floor((epoch_us(TIMESTAMP '2024-01-31 00:00:00') - epoch_us(v.published_date))
                             / 86400000000.0) AS BIGINT) AS d)),
k AS (SELECT * FROM f WHERE likes_to_views IS NOT NULL AND title_length IS NOT NULL
                         AND days_since_published IS NOT NULL AND published_year IS NOT NULL),
s AS (SELECT avg(likes_to_views) m1, stddev_pop(likes_to_views) s1, avg(title_length) m2, stddev_pop(title_length) s2,
             avg(days_since_published) m3, stddev_pop(days_since_published) s3,
             avg(published_year) m4, stddev_pop(published_year) s4 FROM k)
SELECT video_id,
       CASE WHEN s1 = 0 THEN 0.0 ELSE (likes_to_views - m1) / s1 END AS likes_to_views,
       CASE WHEN s2 = 0 THEN 0.0 ELSE (title_length - m2) / s2 END AS title_length,
       CASE WHEN s3 = 0 THEN 0.0 ELSE (days_since_published - m3) / s3 END AS days_since_published,
       CASE WHEN s4 = 0 THEN 0.0 ELSE (published_year - m4) / s4 END AS published_year
FROM k, s
"""
