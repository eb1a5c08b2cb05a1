"""Hand-built edge rows for the column functions and small operators."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from vidstack.functions.dates import date_dim, date_id, days_since, parse_published
from vidstack.functions.durations import clock_seconds, iso_seconds
from vidstack.functions.text import ENGLISH_STOP_WORDS, distinct_content_tokens, tokens
from vidstack.operators import features, profiling, reports, snapshots, warehouse
from vidstack.operators.ranking import dense_codes, exact_percentiles
from vidstack.sources import landing
from vidstack.sources.tables import API_RESPONSES, DEPLOYS, TRANSCRIPT_SEGMENTS, VIDEO_STATS


def _one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_clock_durations(spark):
    df = _one_col(spark, ["PT1H2M3S", "PT15M", None, "", "P1DT2H", "PT1.5S", "N/A", " PT5M", "PT"])
    got = [r[0] for r in df.select(clock_seconds("v")).collect()]
    assert got == [3723, 900, 0, 0, None, None, None, None, None]


def test_iso_durations(spark):
    df = _one_col(spark, ["P1DT2H", "PT1.5S", "N/A", "P0D", "P1W", "PT1H30M", "P1Y", "P1M", "pt5m", None, "",
                          "PT1.5M30S", "P", "PT", "P1DT"])
    got = [r[0] for r in df.select(iso_seconds("v")).collect()]
    assert got == [93600.0, 1.5, None, 0.0, 604800.0, 5400.0, None, None, None, None, None, None, None, None, None]


def test_strict_publication_stamps(spark):
    df = _one_col(spark, ["2021-01-01T10:20:30Z", "2021-01-01 10:20:30Z", "2021-01-01T10:20:30", "",
                          "2021-02-30T00:00:00Z", None])
    got = [r[0] for r in df.select(parse_published("v")).collect()]
    assert got == [dt.datetime(2021, 1, 1, 10, 20, 30), None, None, None, None, None]


def test_elapsed_days(spark):
    as_of = dt.datetime(2024, 1, 31)
    stamps = [as_of - dt.timedelta(hours=2), as_of - dt.timedelta(hours=49), as_of + dt.timedelta(hours=2),
              as_of - dt.timedelta(days=3), None]
    df = spark.createDataFrame([(s,) for s in stamps], "v timestamp_ntz")
    assert [r[0] for r in df.select(days_since("v", as_of)).collect()] == [1, 2, -1, 3, None]


def test_calendar_keys(spark):
    cal = date_dim(spark)
    assert cal.count() == 5844
    assert cal.where(F.col("calendar_day") == F.lit(dt.date(2024, 2, 29))).first()["date_id"] == 5173
    df = spark.createDataFrame([(dt.datetime(2024, 2, 29, 23, 59),), (dt.datetime(2009, 12, 31),), (None,)],
                               "v timestamp_ntz")
    assert [r[0] for r in df.select(date_id("v")).collect()] == [5173, None, None]


def test_iso_week_pairs_with_calendar_year(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 1, 1),), (None,)], "published_date timestamp_ntz")
    rows = reports.videos_per_week(df).collect()
    assert (rows[0]["year"], rows[0]["week"], rows[0]["year_week"]) == (2021, 53, "2021-W53")
    assert rows[1]["year"] is None and rows[1]["year_week"] is None


def test_tag_split(spark):
    df = spark.createDataFrame([("a", "TEDx"), ("b", "animated"), ("c", "music"), ("d", None)], "video_id string, tags string")
    assert [r["matched"] for r in features.split_by_tag(df).collect()] == [True, True, False, False]


def test_tokens_and_stop_words(spark):
    assert len(ENGLISH_STOP_WORDS) == 318
    df = _one_col(spark, ["Café naïve a x_1 don't"])
    assert df.select(tokens("v")).first()[0] == ["café", "naïve", "x_1", "don"]
    assert sorted(df.select(distinct_content_tokens("v")).first()[0]) == ["café", "don", "naïve", "x_1"]


def test_engagement_ratio_zero_views(spark):
    df = spark.createDataFrame([("a", 0, 5, 1), ("b", 10, 5, 1)], "video_id string, total_views long, "
                               "total_likes long, total_comments long")
    rows = {r["video_id"]: r for r in features.engagement_ratios(df).collect()}
    assert rows["a"]["likes_to_views"] is None and rows["a"]["comments_to_views"] is None
    assert rows["b"]["likes_to_views"] == 0.5


def test_category_codes_in_numeric_order(spark):
    df = spark.createDataFrame([(10,), (2,), (1,), (2,), (None,)], "category_id int")
    codes = {r["category_id"]: r["code"] for r in dense_codes(df, "category_id").collect()}
    assert codes == {10: 2, 2: 1, 1: 0}


def test_imputation_statistics(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([1.0, 1.0, 2.0, 2.0, 9.0, None, float("nan")])],
                               "id int, likes double")
    for strategy, expected in [("mean", 3.0), ("median", 2.0), ("mode", 1.0)]:
        filled = profiling.impute(df, strategy, ("likes",)).orderBy("id").collect()
        assert filled[5]["likes"] == expected and filled[6]["likes"] == expected
        assert filled[4]["likes"] == 9.0


def test_exact_percentiles_interpolate(spark):
    df = spark.createDataFrame([("a", float(v)) for v in [1, 2, 3, 4]] + [("b", 5.0)], "g string, x double")
    rows = {r["g"]: r for r in exact_percentiles(df, ["g"], "x", [0.25, 0.5, 0.75]).collect()}
    assert (rows["a"]["q0"], rows["a"]["q1"], rows["a"]["q2"]) == (1.75, 2.5, 3.25)
    assert rows["b"]["q1"] == 5.0


def test_population_deviation(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (10.0,)], "x double")
    (name, mean, sd), = features.fit_scaler(df, ["x"])
    assert math.isclose(sd, 4.0276819911981905) and math.isclose(mean, 13 / 3)
    constant = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    assert [r[0] for r in features.standardize(constant, ["x"], []).collect()] == [0.0, 0.0]


def test_average_rounds_half_to_even(spark):
    for views, expected in [([2, 3], 2), ([3, 4], 4), ([1, 2, 2], 2), ([], None)]:
        df = spark.createDataFrame([(v,) for v in views], "total_views long")
        assert reports.average_views(df).first()[0] == expected


def test_response_validation(spark):
    # Made-up landed responses for the test, including deliberately truncated
    # and malformed bodies.
    good = '{"items":[{"snippet":{"title":"T","publishedAt":"2020-01-02T03:04:05Z","categoryId":"22",' \
           '"tags":["a","b"]},"contentDetails":{"duration":"PT1M"},"statistics":{"viewCount":"12","likeCount":"0"}}]}'
    at = dt.datetime(2024, 1, 30, tzinfo=dt.timezone.utc)
    rows = [("abcdefghijk", 40, 200, at, good), ("abcdefghij", 40, 200, at, good), ("abcdefghijkl", 40, 200, at, good),
            ("bbcdefghijk", 40, 403, at, None), ("cbcdefghijk", 40, 200, at, '{"items": []}'),
            ("dbcdefghijk", 40, 200, at, '{"items": [{"snippet"'), ("ebcdefghijk", 40, 200, at, '{"kind": "x"}')]
    df = spark.createDataFrame(rows, API_RESPONSES)
    flat = landing.flatten_responses(df).collect()
    assert len(flat) == 1
    row = flat[0]
    assert (row["views"], row["likes"], row["comments"], row["category_id"]) == (12, 0, None, 22)
    assert row["tags"] == ["a", "b"] and row["published_at"] == dt.datetime(2020, 1, 2, 3, 4, 5)
    reasons = {r["video_id"]: r["reason"] for r in landing.quarantine_responses(df).collect()}
    assert reasons == {"abcdefghij": "bad_id", "abcdefghijkl": "bad_id", "bbcdefghijk": "http_status",
                       "cbcdefghijk": "no_items", "dbcdefghijk": "bad_json", "ebcdefghijk": "no_items"}


def test_transcript_assembly_keeps_text_exactly(spark):
    # Made-up caption segments for the test.
    rows = [("v", "en", 2, " b"), ("v", "en", 1, "a\n"), ("v", "en", 2, " b"), ("v", "en", 3, None), ("v", "en", 4, ""),
            ("v", "nl", 0, "x"), ("w", "en", 1, None), ("v", "en-GB", 5, "z")]
    df = spark.createDataFrame(rows, TRANSCRIPT_SEGMENTS)
    got = landing.assemble_transcripts(df, chunk=2).collect()
    assert [(r["video_id"], r["transcript"], r["n_segments"]) for r in got] == [("v", "a\n  b ", 3)]


def test_retention_boundary(spark):
    as_of = dt.datetime(2024, 1, 31)
    utc = dt.timezone.utc
    deploys = spark.createDataFrame([(1, (as_of - dt.timedelta(days=8)).replace(tzinfo=utc)),
                                     (2, (as_of - dt.timedelta(days=8, seconds=1)).replace(tzinfo=utc))], DEPLOYS)
    facts = spark.createDataFrame([(1, 1, "a", 1, 1, 1, 1, 1, None, 0, 0), (2, 1, "a", 1, 2, 1, 1, 1, None, 0, 0),
                                   (3, 1, "a", 1, 9, 1, 1, 1, None, 0, 0)], VIDEO_STATS)
    kept = sorted(r["deploy_id"] for r in warehouse.expire_snapshots(facts, deploys, as_of).collect())
    assert kept == [1, 9]


def test_previous_week_lag_and_asof(spark):
    as_of = dt.datetime(2024, 1, 31)
    utc = dt.timezone.utc
    deploys = spark.createDataFrame([(i + 1, (as_of - dt.timedelta(days=d)).replace(tzinfo=utc))
                                     for i, d in enumerate([14, 7, 0])], DEPLOYS)
    facts = spark.createDataFrame([(i + 1, 1, "a", 1, i + 1, v, v // 10, 0, None, 5, 5)
                                   for i, v in enumerate([100, 150, 220])], VIDEO_STATS)
    lag = snapshots.previous_week_lag(facts, deploys, as_of).first()
    asof = snapshots.previous_week_asof(facts, deploys, as_of).first()
    assert (lag["deploy_id"], lag["previous_week_views"]) == (3, 100)
    assert (asof["deploy_id"], asof["previous_week_views"]) == (3, 150)


@pytest.mark.parametrize("views", [[2, 3]])
def test_latest_snapshot_breaks_ties_by_id(spark, views):
    facts = spark.createDataFrame([(10, 1, "a", 1, 5, views[0], 0, 0, None, 0, 0),
                                   (11, 1, "a", 1, 5, views[1], 0, 0, None, 0, 0),
                                   (12, 1, "a", 1, 4, 99, 0, 0, None, 0, 0)], VIDEO_STATS)
    assert snapshots.latest_snapshot(facts).first()["video_statistics_id"] == 11


def test_iso_week_year_option(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 1, 1),)], "published_date timestamp_ntz")
    row = reports.videos_per_week(df, iso_year=True).first()
    assert (row["year"], row["week"], row["year_week"]) == (2020, 53, "2020-W53")


def test_csv_scan_reads_pandas_missing_tokens(spark, scratch):
    from vidstack.sources.files import scan_csv, write_csv
    from vidstack.sources.tables import RAW_METADATA
    # Made-up export rows for the test, with awkward text on purpose.
    rows = [("a", " spaced, title ", "NA", 1, 1.0, None, 2.0, "", "PT1M", 3),
            ("b", 'quote " and\nnewline', "x|y", 2, None, 1.0, 1.0, "2020-01-01T00:00:00Z", "N/A", None)]
    df = spark.createDataFrame(rows, RAW_METADATA)
    write_csv(df, scratch + "/csv")
    back = {r["video_id"]: r for r in scan_csv(spark, scratch + "/csv", RAW_METADATA).collect()}
    assert back["a"]["title"] == " spaced, title " and back["a"]["tags"] is None
    assert back["a"]["published_at"] is None and back["b"]["duration"] is None
    assert back["b"]["title"] == 'quote " and\nnewline' and back["b"]["likes"] is None


def test_upsert_can_keep_rating_of_unchanged_transcript(spark):
    from vidstack.sources.tables import VIDEOS, FLAT_RESPONSE
    videos = spark.createDataFrame([("aaaaaaaaaaa", "t", dt.datetime(2020, 1, 1), "", "PT1M", "Positive", "same"),
                                    ("bbbbbbbbbbb", "t", dt.datetime(2020, 1, 1), "", "PT1M", "Negative", "old")], VIDEOS)
    at = dt.datetime(2024, 1, 30, tzinfo=dt.timezone.utc)
    flat = spark.createDataFrame([(v, 40, at, "n", dt.datetime(2020, 1, 1), 22, ["x"], "PT2M", 1, 1, 1)
                                  for v in ("aaaaaaaaaaa", "bbbbbbbbbbb")], FLAT_RESPONSE)
    texts = spark.createDataFrame([("aaaaaaaaaaa", "same", 1), ("bbbbbbbbbbb", "new", 1)],
                                  "video_id string, transcript string, n_segments long")
    default = {r["video_id"]: r["sentiment_rating"] for r in warehouse.upsert_videos(videos, flat, texts).collect()}
    kept = {r["video_id"]: r["sentiment_rating"]
            for r in warehouse.upsert_videos(videos, flat, texts, keep_unchanged_rating=True).collect()}
    assert default == {"aaaaaaaaaaa": None, "bbbbbbbbbbb": None}
    assert kept == {"aaaaaaaaaaa": "Positive", "bbbbbbbbbbb": None}


def test_long_texts_are_tokenised_whole(spark):
    # Made-up texts: one word of 100,000 letters, and 200,000 words each followed by an emoji.
    df = spark.createDataFrame([("q" * 100_000,), ("word\U0001f642 " * 200_000,)], "v string")
    found = df.select(F.size(tokens("v")).alias("n"), F.length(tokens("v")[0]).alias("first")).collect()
    assert [tuple(row) for row in found] == [(1, 100_000), (200_000, 4)]


def test_durations_and_stamps_are_read_strictly(spark):
    from vidstack.functions.dates import parse_published
    from vidstack.functions.durations import clock_seconds, iso_seconds
    texts = ["PT15M", "PT15M\n", "PT9999999999999999H", "PT" + "9" * 25 + "S"]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    assert [r[0] for r in df.select(clock_seconds("v")).collect()] == [900, None, None, None]
    assert [r[0] for r in df.limit(2).select(iso_seconds("v")).collect()] == [900.0, None]
    stamps = ["2020-01-02T10:20:59Z", "2020-01-02T10:20:60Z", "2020-01-02T10:20:59Z\n"]
    df = spark.createDataFrame([(t,) for t in stamps], "v string")
    assert [r[0] is None for r in df.select(parse_published("v")).collect()] == [False, True, True]


def test_text_behind_a_json_object_is_bad_json(spark):
    from vidstack.sources.landing import parse_responses
    good = '{"items":[{"snippet":{"title":"t"}}]}'
    bodies = [good, good + "\n", good + " x", good + good, good + "," + good, good[:-1]]
    rows = spark.createDataFrame([("aaaaaaaaaaa", 40, 200, None, b) for b in bodies],
                                 "video_id string, deploy_id int, status int, fetched_at timestamp, body string")
    assert [r["reason"] for r in parse_responses(rows).select("reason").collect()] == [None, None] + ["bad_json"] * 4


def test_constant_column_scales_to_zero(spark):
    from vidstack.operators.features import standardize
    df = spark.range(324).repartition(4).selectExpr("id", "0.1D as x")
    assert standardize(df, ["x"], ["id"]).where("x <> 0").count() == 0


def test_refresh_runs_again_and_resumes(spark, odd, scratch):
    from vidstack.plans.warehouse import refresh_warehouse
    from vidstack.sources.tables import DEPLOYS
    from vidstack.sources.warehouse import Warehouse
    runs = []
    for day in (30, 31, 31):
        refresh_warehouse(spark, odd, scratch, as_of=dt.datetime(2024, 1, day, 12))
        runs.append(Warehouse(spark, scratch).read("deploys", DEPLOYS).count())
    assert runs[1] == runs[0] + 1 and runs[2] == runs[1]
