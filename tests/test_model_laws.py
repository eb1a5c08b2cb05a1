"""Laws of the model, sketch and write-back jobs, checked against brute force."""

import math
import os
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from vidstack.operators import naive_bayes as nb, snapshots
from vidstack.sources import landing
from vidstack.operators.features import POPULARITY_FEATURES
from vidstack.plans import popularity, profiling, sentiment, sketches, warehouse
from vidstack.sources.tables import Tables


def _brute_silhouette(x, labels):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    s = []
    for i in range(len(x)):
        own = labels == labels[i]
        if own.sum() <= 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = d[i, ~own].mean()
        s.append((b - a) / max(a, b))
    return float(np.mean(s))


@pytest.fixture(scope="module")
def labelled(spark, sf):
    return popularity.labelled_facts(spark, sf)


def test_exact_and_sampled_silhouette_agree(spark, sf):
    exact = popularity.silhouette(spark, sf).first()
    approx = popularity.approx_silhouette(spark, sf).first()
    assert exact["points"] == approx["points"]
    assert abs(exact["silhouette"] - approx["silhouette"]) <= 0.02


def test_offline_kmeans_laws(spark, sf, scratch):
    twelve = popularity.kmeans_fit_twelve(spark, sf, model_dir=os.path.join(scratch, "m12")).collect()
    kept = profiling.clean_dataset(spark, sf).count()
    assert sorted(r["cluster"] for r in twelve) == [0, 1]
    assert sum(r["size"] for r in twelve) <= kept and all(len(r["centroid"]) == 12 for r in twelve)
    four = {r["label"]: r for r in popularity.kmeans_fit_four(spark, sf, model_dir=os.path.join(scratch, "m4")).collect()}
    assert set(four) == {"Popular", "Not Popular"}
    assert four["Popular"]["centroid"][3] > four["Not Popular"]["centroid"][3]


def test_split_is_repeatable_and_stable(spark, sf):
    full = {r["doc_id"]: r["split"] for r in sentiment.train_test_split(spark, sf).collect()}
    docs = Tables(spark, sf).labelled_transcripts
    part = {r["doc_id"]: r["split"] for r in nb.train_test_split(docs.where(F.col("doc_id") % 3 != 0)
                                                                  .repartition(5)).collect()}
    assert all(full[k] == v for k, v in part.items())
    n = len(full)
    tests = sum(1 for v in full.values() if v == "test")
    assert abs(tests - 0.2 * n) <= max(3 * math.sqrt(n), 2)


def test_training_job_reports_consistent_counts(spark, sf, scratch):
    row = sentiment.train_sentiment_model(spark, sf, model_dir=os.path.join(scratch, "nb")).first()
    docs = Tables(spark, sf).labelled_transcripts.where(F.col("transcript").isNotNull()).count()
    assert row["train_rows"] + row["test_rows"] == docs
    again = sentiment.train_sentiment_model(spark, sf, model_dir=os.path.join(scratch, "nb2")).first()
    assert tuple(row) == tuple(again)


def test_sentiment_write_back_keeps_stored_ratings(spark, sf, scratch):
    before = {r["video_id"]: r["sentiment_rating"] for r in Tables(spark, sf).videos.collect()}
    after = {r["video_id"]: r["sentiment_rating"]
             for r in sentiment.write_back_sentiment(spark, sf, warehouse_root=os.path.join(scratch, "v")).collect()}
    assert set(before) == set(after)
    assert all(after[k] == v for k, v in before.items() if v is not None)
    assert {v for v in after.values() if v is not None} <= {"Positive", "Negative"}


def test_popularity_write_back_labels_whole_video(spark, sf, scratch):
    out = popularity.write_back_popularity(spark, sf, warehouse_root=os.path.join(scratch, "f"))
    assert out.count() == Tables(spark, sf).video_stats.count()
    labels = out.where(F.col("popularity_score").isin("Popular", "Not Popular"))
    assert labels.groupBy("video_id").agg(F.countDistinct("popularity_score").alias("n")).where("n > 1").count() == 0


def test_sketches_within_their_bounds(spark, sf):
    flat = landing.flatten_responses(Tables(spark, sf).api_responses)
    exact = {r["deploy_id"]: r["n"] for r in flat.groupBy("deploy_id").agg(F.count("*").alias("n")).collect()}
    approx = {r["deploy_id"]: r["videos"] for r in sketches.approx_distinct_videos_per_run(spark, sf).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    latest = snapshots.latest_snapshot(Tables(spark, sf).video_stats).select(
        "category_id", "total_views").toPandas()
    for r in sketches.approx_views_quantiles(spark, sf).collect():
        group = latest["category_id"].isna() if r["category_id"] is None else latest["category_id"] == r["category_id"]
        vals = np.sort(latest.loc[group, "total_views"].to_numpy())
        assert r["videos"] == len(vals)
        for p, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            ranks = np.nonzero(vals == got)[0]
            # an integer rank can be half a step from a fractional exact rank
            assert ranks.size and min(abs(ranks - p * (len(vals) - 1))) <= max(0.01 * len(vals), 0.5)


def test_seeding_twice_changes_nothing(spark, sf, scratch):
    root = os.path.join(scratch, "wh")
    first = sorted(warehouse.seed_categories(spark, sf, warehouse_root=root).collect())
    second = sorted(warehouse.seed_categories(spark, sf, warehouse_root=root).collect())
    assert first == second and len(first) == 32


def test_full_refresh_runs(spark, sf, scratch):
    counts = {r["table_name"]: r["rows"] for r in warehouse.refresh_warehouse(
        spark, sf, warehouse_root=os.path.join(scratch, "refresh")).collect()}
    assert counts["deploys"] == 41 and counts["categories"] == 32
    assert counts["videos"] >= Tables(spark, sf).videos.count()


def test_approx_describe_ranks_within_bound(spark, sf):
    raw = Tables(spark, sf).raw_metadata.toPandas()
    for r in profiling.approx_describe_numeric(spark, sf).collect():
        vals = np.sort(raw[r["column_name"]].dropna().to_numpy(dtype=float))
        vals = vals[~np.isnan(vals)]
        assert r["count"] == len(vals) and r["min"] == vals[0] and r["max"] == vals[-1]
        for p, got in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
            ranks = np.nonzero(vals == got)[0]
            assert ranks.size and min(abs(ranks - p * (len(vals) - 1))) <= 0.01 * len(vals)


def test_exact_silhouette_on_labelled_facts_matches_brute_force(spark, sf, labelled):
    pdf = labelled.where(F.col("popularity_label").isNotNull()).select(
        "cluster", *[f"z_{f}" for f in POPULARITY_FEATURES]).toPandas()
    x = pdf[[f"z_{f}" for f in POPULARITY_FEATURES]].to_numpy(dtype=float)
    lab = pdf["cluster"].to_numpy()
    sums = np.zeros((len(x), 2))
    for start in range(0, len(x), 512):
        d = np.sqrt(((x[start:start + 512, None, :] - x[None, :, :]) ** 2).sum(axis=2))
        sums[start:start + 512, 0] = d[:, lab == 0].sum(axis=1)
        sums[start:start + 512, 1] = d[:, lab == 1].sum(axis=1)
    n = np.array([(lab == 0).sum(), (lab == 1).sum()])
    idx = np.arange(len(x))
    a = sums[idx, lab] / (n[lab] - 1)
    b = sums[idx, 1 - lab] / n[1 - lab]
    expected = float(np.mean(np.where(n[lab] > 1, (b - a) / np.maximum(a, b), 0.0)))
    got = popularity.silhouette(spark, sf).first()
    assert got["points"] == len(x)
    assert math.isclose(got["silhouette"], expected, rel_tol=1e-9)


def test_kmeans_centres_are_means_of_their_points(spark, sf, scratch):
    from vidstack.functions.dates import DEFAULT_AS_OF
    from vidstack.sources import models
    model_dir = os.path.join(scratch, "m4")
    out = {r["label"]: r for r in popularity.kmeans_fit_four(spark, sf, model_dir=model_dir).collect()}
    scaler = models.load_scaler(spark, model_dir)
    centres, labels = models.load_centres(spark, model_dir)
    rows = popularity._clean_points(spark, sf, popularity.FOUR_CLEAN, DEFAULT_AS_OF).select(
        *popularity.FOUR_CLEAN).toPandas().to_numpy(dtype=float)
    z = np.column_stack([(rows[:, i] - m) / s if s else np.zeros(len(rows)) for i, (_, m, s) in enumerate(scaler)])
    c = np.array(centres)
    assign = ((z[:, None, :] - c[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
    for j, label in enumerate(labels):
        members = z[assign == j]
        assert out[label]["size"] == len(members)
        assert np.allclose(members.mean(axis=0), c[j], atol=1e-3)


def test_scored_sentiment_matches_python_scoring_with_saved_model(spark, sf, scratch):
    import regex

    from vidstack.functions.text import ENGLISH_STOP_WORDS
    from vidstack.sources import models
    model_dir = os.path.join(scratch, "nb-model")
    sentiment.train(spark, sf, model_dir, min_df=3)
    vocab, params = models.load_sentiment_model(spark, model_dir)
    assert vocab.count() > 0
    weights = {}
    priors = {}
    for r in params.collect():
        if r["term"] is None:
            priors[r["label"]] = r["log_value"]
        else:
            weights.setdefault(r["term"], {})[r["label"]] = r["log_value"]
    got = {r["video_id"]: r["sentiment_rating"]
           for r in sentiment.score_sentiment(spark, sf, model_dir=model_dir,
                                              warehouse_root=os.path.join(scratch, "wh")).collect()}
    pending = nb.pending_sentiment(Tables(spark, sf).videos).collect()
    assert set(got) == {r["video_id"] for r in pending}
    for r in pending:
        terms = set(regex.findall(r"[\p{L}\p{N}_]{2,}", r["transcript"].lower())) - ENGLISH_STOP_WORDS
        s0 = priors[0] + sum(weights[t][0] for t in terms if t in weights)
        s1 = priors[1] + sum(weights[t][1] for t in terms if t in weights)
        if abs(s1 - s0) > 1e-9:
            assert got[r["video_id"]] == ("Positive" if s1 > s0 else "Negative")
