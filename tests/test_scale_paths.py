"""Jobs that avoid moving data give what the plain way gives."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from vidstack.functions import text as text_functions
from vidstack.operators import naive_bayes as nb
from vidstack.operators import profiling, ranking, snapshots
from vidstack.operators import warehouse as warehouse_ops
from vidstack.plans import warehouse
from vidstack.sources import landing
from vidstack.sources.tables import FLAT_RESPONSE, TRANSCRIPT_SEGMENTS, VIDEO_STATS, VIDEOS, Tables
from vidstack.sources.warehouse import Warehouse


@pytest.mark.parametrize("few", [0, 1000, 50_000])
def test_quantiles_of_awkward_values(spark, monkeypatch, few):
    monkeypatch.setattr(ranking, "FEW", few)
    rng = np.random.default_rng(3)
    columns = {"ties": rng.integers(0, 5, 4000).astype(float), "tail": np.exp(rng.normal(0, 12, 4000)), "one": np.full(7, -0.0),
               "close": 1 + np.arange(3000) * np.finfo(float).eps, "huge": np.r_[(rng.random(500) - 0.5) * 1.7e308, [-np.inf] * 3]}
    rows = [(name, float(x)) for name, values in columns.items() for x in values]
    table = spark.createDataFrame([*rows, (None, 4.0), ("ties", None), ("ties", float("nan")), ("empty", None)], "g string, x double")
    found = {row["g"]: list(row)[1:] for row in ranking.exact_percentiles(table, ["g"], "x", [0.0, 0.25, 0.5, 0.9, 1.0]).collect()}
    assert found.pop(None) == [4.0] * 5 and set(found) == set(columns)
    for name, values in columns.items():
        ordered = np.sort(values)
        for p, got in zip([0.0, 0.25, 0.5, 0.9, 1.0], found[name]):
            place = p * (len(values) - 1)
            low, high = ordered[int(np.floor(place))], ordered[int(np.ceil(place))]
            assert low <= got <= high and got == pytest.approx(low if low == high else low + (place % 1) * (high - low), rel=1e-12)


def test_scores_are_equal_with_and_without_a_join(spark, sf):
    docs = nb.documents(Tables(spark, sf).labelled_transcripts)
    params = nb.naive_bayes_fit(docs, nb.fit_vocabulary(docs, min_df=3))
    inside, joined = (nb.predict_scores(docs, params, "doc_id", most_terms=most).select("doc_id", "log_odds", "prediction")
                      for most in (nb.MOST_TERMS, 10))
    assert sorted(inside.collect()) == sorted(joined.collect())
    assert "Exchange" not in inside._jdf.queryExecution().executedPlan().toString()


def test_repeats_are_found_by_digest(spark):
    rows = [("a", None, 0.0), ("a", None, -0.0), (None, "a", 0.0), ("b", "c", float("nan")), ("b", "c", float("nan")), ("B", "c", None)]
    table = spark.createDataFrame(rows, "x string, y string, z double")
    assert tuple(profiling.count_duplicates(table).first()) == (6, 4, 2)
    assert tuple(profiling.count_duplicates(table.limit(0)).first()) == (0, 0, 0)


def files_by_run(wh):
    found = {}
    for path in wh.read("video_stats", VIDEO_STATS).inputFiles():
        found.setdefault(path.split("deploy_id=")[1].split("/")[0], set()).add(path)
    return found


def test_previous_week_changes_the_files_of_one_run(spark, sf, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    facts, deploys = Tables(spark, sf).video_stats, Tables(spark, sf).deploys
    wh.write_version("video_stats", facts, ["deploy_id"])
    as_of = dt.datetime(2024, 1, 31)
    before = files_by_run(wh)
    updates = warehouse.previous_week_asof(spark, sf, as_of, wh.root)
    run = str(updates.first()["deploy_id"])
    after = files_by_run(wh)
    assert {name for name in before if before[name] != after[name]} == {run}
    expected = snapshots.apply_previous_week(facts, snapshots.previous_week_asof(facts, deploys, as_of))
    for _ in range(2):  # doing it again gives the same table
        stored = wh.read("video_stats", VIDEO_STATS)
        assert stored.count() == facts.count() and stored.exceptAll(expected.select(*stored.columns)).isEmpty()
        warehouse.previous_week_asof(spark, sf, as_of, wh.root)
    # Rows added later join those of the earlier versions.
    wh.append("video_stats", facts.where(F.col("deploy_id") == 3).withColumn("video_statistics_id", -F.col("video_statistics_id")), ["deploy_id"])
    assert wh.read("video_stats", VIDEO_STATS).count() == facts.count() + facts.where("deploy_id = 3").count()


@pytest.fixture()
def plain_joins(spark):
    """Joins and partitions as with large tables: nothing is broadcast or merged because it is small."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def test_many_tasks_share_a_long_transcript(spark, plain_joins):
    # Made-up caption segments for the test; each comes twice.
    rows = [("v", "en", pos, f"t{pos}") for pos in range(100)] * 2
    by_video = spark.createDataFrame(rows, TRANSCRIPT_SEGMENTS).join(spark.createDataFrame([("v",)], "video_id string"), "video_id", "left_semi")
    chunks = landing.transcript_chunks(by_video, chunk=10).select("chunk", "text", "n_segments", F.spark_partition_id()).collect()
    assert sorted(row[:3] for row in chunks) == [(k, " ".join(f"t{10 * k + i}" for i in range(10)), 10) for k in range(10)]
    assert len({row[3] for row in chunks}) > 2


def test_upsert_streams_transcripts_past_the_other_attributes(spark, plain_joins):
    day, at = dt.datetime(2020, 1, 1), dt.datetime(2024, 1, 30, tzinfo=dt.timezone.utc)
    videos = spark.createDataFrame([(v, "t", day, "", "PT1M", "Positive", "old") for v in ("kept", "known")], VIDEOS)
    flat = spark.createDataFrame([(v, 40, at, "n", day, 22, ["x"], "PT2M", 1, 1, 1) for v in ("known", "new", "silent")], FLAT_RESPONSE)
    texts = spark.createDataFrame([(v, f"text of {v}", 1) for v in ("kept", "known", "new", "other")],
                                  "video_id string, transcript string, n_segments long")
    after = warehouse_ops.upsert_videos(videos, flat, texts)
    # Sorting would hold a long transcript several times in one task.
    assert "LeftOuter, BuildLeft" in after._jdf.queryExecution().executedPlan().toString()
    assert sorted(after.select("video_id", "title", "sentiment_rating", "transcript").collect()) == [
        ("kept", "t", "Positive", "old"), ("known", "n", None, "text of known"), ("new", "n", None, "text of new"), ("silent", "n", None, None)]


def test_long_texts_are_read_in_parts(spark, monkeypatch):
    monkeypatch.setattr(text_functions, "PART_PATTERN", text_functions.PART_PATTERN.replace("1000000", "7"))
    # Made-up texts for the test.
    texts = ["The ocean, the OCEAN\nand\u00e9 wide  seas; x yz", " ", "", None, "unbroken" * 9, "\u65e5\u672c\U0001f642\u65e5\u672c a\u03a3 \u03a3\u03a3 end"]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    for found, plain in df.select(text_functions.distinct_tokens("v"), F.array_distinct(text_functions.tokens("v"))).collect():
        assert found == plain
    parts = df.select(F.regexp_extract_all("v", F.lit(text_functions.PART_PATTERN), F.lit(0))).first()[0]
    assert len(parts) > 3 and "".join(parts) == texts[0]


def test_labels_are_stored_without_sorting_transcripts(spark, plain_joins):
    videos = spark.createDataFrame([(v, "t", None, "", "PT1M", old, "text") for v, old in (("a", None), ("b", "Negative"), ("c", None))], VIDEOS)
    labels = spark.createDataFrame([("a", "Positive"), ("b", "Positive"), ("c", None)], "video_id string, sentiment_rating string")
    after = warehouse_ops.write_back_sentiment(videos, labels)
    assert "LeftOuter, BuildRight" in after._jdf.queryExecution().executedPlan().toString()
    assert sorted(after.select("video_id", "sentiment_rating").collect()) == [("a", "Positive"), ("b", "Negative"), ("c", None)]
