"""Offline training jobs: choice of the vocabulary bound, and the popularity model."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, connect
from vidstack.operators import naive_bayes as nb
from vidstack.plans import popularity, sentiment
from vidstack.sources import models


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_cross_validation_matches_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    bounds = [2, 5, 20, 1000]
    assert_same(sentiment.tune_sentiment_model(spark, root, bounds), sentiment.tune_sentiment_model_sql(bounds), connect(root))


def test_cross_validation_of_few_rows(spark):
    schema = "doc_id bigint, transcript string, label int"
    nothing = nb.cross_validate(spark.createDataFrame([], schema), [1, 2]).orderBy("min_df").collect()
    assert [tuple(row) for row in nothing] == [(1, 0, 0.0, 0.0, 0.0, True), (2, 0, 0.0, 0.0, 0.0, False)]
    # Made-up rows: only fold 0 has a negative one, so its own model never says 0.
    rows = [(0, "dull talk", 0), (1, "good talk", 1), (-4, "good talk", 1), (2, "good", 1)]
    found = nb.cross_validate(spark.createDataFrame(rows, schema), [1]).first()
    assert found["rows"] == 4 and found["accuracy"] == 0.75


def test_popularity_model(spark, sf, scratch):
    out = os.path.join(scratch, "model")
    rows = popularity.train_popularity_model(spark, sf, out).toPandas()
    points = rows[popularity.FOUR_CLEAN].to_numpy()
    assert len(rows) and np.allclose(points.mean(axis=0), 0, atol=1e-9) and np.allclose(points.std(axis=0), 1)
    popular = (rows["popularity_score"] == "Popular").to_numpy()
    assert points[popular, 3].mean() > points[~popular, 3].mean()
    own, other = points[popular].mean(axis=0), points[~popular].mean(axis=0)
    nearer = np.linalg.norm(points - own, axis=1) < np.linalg.norm(points - other, axis=1)
    assert (nearer == popular).mean() > 0.99
    assert len(models.load_centres(spark, f"{out}/model")[0]) == 2
    compared = {r["features"]: r["silhouette"] for r in spark.read.parquet(f"{out}/comparison").collect()}
    assert set(compared) == {4, 12} and all(-1 <= score <= 1 for score in compared.values())
    assert spark.read.option("header", True).csv(f"{out}/clean").where(F.col("title").isNotNull()).count() >= len(rows)
