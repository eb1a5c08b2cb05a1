"""Report operators: rankings, averages and calendar counts over the warehouse."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidstack.functions.dates import CALENDAR_END, CALENDAR_START, DEFAULT_AS_OF, day_of_date_id, days_since
from vidstack.functions.durations import iso_seconds
from vidstack.operators.features import ratio
from vidstack.operators.snapshots import latest_snapshot


def top_by(facts: DataFrame, videos: DataFrame, measure: str, k: int = 5,
           start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """The k videos with the largest ``measure`` in their latest snapshot.

    Ties go to the smaller video_id.  ``orderBy(...).limit(k)`` plans as a
    per-partition top-k followed by a merge of k rows per partition, so no
    global sort happens; the rank window then runs over at most k rows.
    """
    latest = latest_snapshot(facts, ["date_id", measure])
    latest = latest.where(day_of_date_id("date_id", start, end).isNotNull())
    ranked = (latest.join(videos.select("video_id", "title"), "video_id", "inner")
              .select("video_id", "title", measure, day_of_date_id("date_id", start, end).alias("published_day"))
              .orderBy(F.desc(measure), F.asc("video_id")).limit(k))
    order = Window.orderBy(F.desc(measure), F.asc("video_id"))
    return ranked.select(F.row_number().over(order).alias("rank"), "video_id", "title", measure, "published_day")


def round_half_even_ratio(total: Column, n: Column) -> Column:
    """total / n rounded to a whole number, halves to the even neighbour, exactly.

    Integer arithmetic on an exact decimal sum avoids the double rounding a
    floating mean would bring to the .5 cases.
    """
    q = F.floor(total / n)
    r = total - q * n
    twice = r * 2
    up = (twice > n) | ((twice == n) & (F.pmod(q, F.lit(2)) == 1))
    return F.when(n > 0, (q + F.when(up, 1).otherwise(0)).cast("bigint"))


def average_views(facts: DataFrame) -> DataFrame:
    agg = facts.agg(F.sum(F.col("total_views").cast("decimal(38,0)")).alias("s"), F.count("total_views").alias("n"))
    return agg.select(round_half_even_ratio(F.col("s"), F.col("n").cast("decimal(38,0)")).alias("average_views"))


def videos_per_week(videos: DataFrame, iso_year: bool = False) -> DataFrame:
    """Videos per calendar year and ISO week number, newest first.

    Calendar year is paired with the ISO week, as the original report does,
    so 2021-01-01 counts as (2021, 53); ``iso_year`` pairs the week with its
    ISO week-based year instead, giving (2020, 53).
    """
    year = (F.expr("extract(YEAROFWEEK FROM published_date)").cast("int") if iso_year
            else F.year("published_date"))
    counted = videos.groupBy(year.alias("year"),
                             F.weekofyear("published_date").alias("week")).agg(F.count(F.lit(1)).alias("videos"))
    return (counted.select("year", "week", F.concat(F.col("year").cast("string"), F.lit("-W"),
                                                    F.col("week").cast("string")).alias("year_week"), "videos")
            .orderBy(F.desc_nulls_last("year"), F.desc_nulls_last("week")))


def average_duration(videos: DataFrame) -> DataFrame:
    agg = videos.agg(F.avg(iso_seconds("duration")).alias("avg_seconds"))
    return agg.select("avg_seconds", F.floor(F.col("avg_seconds") / 60).cast("bigint").alias("minutes"),
                      F.floor(F.pmod(F.col("avg_seconds"), F.lit(60.0))).cast("bigint").alias("seconds"))


def label_counts(facts: DataFrame) -> DataFrame:
    latest = latest_snapshot(facts, ["popularity_score"])
    return (latest.groupBy("popularity_score").agg(F.count(F.lit(1)).alias("videos"))
            .orderBy(F.desc("videos"), F.asc("popularity_score")))


_COUNTERS = ["total_views", "total_likes", "total_comments"]


def popularity_trends(facts: DataFrame, categories: DataFrame, categories_filter: list[int] | None = None) -> DataFrame:
    latest = latest_snapshot(facts, ["category_id", *_COUNTERS])
    if categories_filter is not None:
        latest = latest.where(F.col("category_id").isin(*categories_filter))
    grouped = latest.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("videos"), F.sum("total_views").alias("total_views"),
        F.sum("total_likes").alias("total_likes"), F.sum("total_comments").alias("total_comments"),
        F.avg("total_views").alias("avg_views"))
    names = categories.select("category_id", "category_name")
    return grouped.join(names, "category_id", "left").select(
        "category_id", "category_name", "videos", "total_views", "total_likes", "total_comments", "avg_views")


def popularity_by_year(facts: DataFrame, videos: DataFrame) -> DataFrame:
    latest = latest_snapshot(facts, _COUNTERS).join(videos.select("video_id", "published_date"), "video_id", "inner")
    grouped = latest.groupBy(F.year("published_date").alias("year")).agg(
        F.count(F.lit(1)).alias("videos"), F.sum("total_views").alias("total_views"),
        F.sum("total_likes").alias("total_likes"), F.sum("total_comments").alias("total_comments"))
    return grouped.withColumn("like_rate", ratio("total_likes", "total_views"))


def view_velocity(facts: DataFrame, videos: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    latest = latest_snapshot(facts, ["total_views"]).join(
        videos.select("video_id", "published_date"), "video_id", "inner")
    days = days_since("published_date", as_of)
    return latest.select("video_id", "total_views", days.alias("days"),
                         F.when(days > 0, F.col("total_views").cast("double") / days).alias("views_per_day"))


RATED = ("Positive", "Negative")


def _strip(text: Column) -> Column:
    """Remove surrounding white space of any kind (not only the space character)."""
    return F.regexp_replace(text, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")


def sentiment_trends(videos: DataFrame, period: str = "month") -> DataFrame:
    rated = videos.where(F.col("sentiment_rating").isin(*RATED) & F.col("published_date").isNotNull())
    grouped = rated.groupBy(F.trunc(F.to_date("published_date"), period).alias("period_start")).agg(
        F.count(F.lit(1)).alias("rated"),
        F.count_if(F.col("sentiment_rating") == "Positive").alias("positive"),
        F.count_if(F.col("sentiment_rating") == "Negative").alias("negative"))
    return grouped.withColumn("positive_share", F.col("positive") / F.col("rated"))


def topic_resonance(videos: DataFrame) -> DataFrame:
    rated = videos.where(F.col("sentiment_rating").isin(*RATED))
    grouped = video_tags(rated, "sentiment_rating").groupBy("tag").agg(
        F.count(F.lit(1)).alias("rated"), F.count_if(F.col("sentiment_rating") == "Positive").alias("positive"))
    return grouped.withColumn("positive_share", F.col("positive") / F.col("rated"))


def video_tags(videos: DataFrame, *keep: str) -> DataFrame:
    """(video_id, tag) and the columns to ``keep``: tags split on ',', trimmed, lower-cased, empty dropped, once per video."""
    tags = F.array_distinct(F.filter(F.transform(F.split(F.coalesce("tags", F.lit("")), ","),
                                                 lambda t: F.lower(_strip(t))), lambda t: t != ""))
    return videos.select("video_id", *keep, F.explode(tags).alias("tag"))


def popularity_by_tag(facts: DataFrame, videos: DataFrame) -> DataFrame:
    """Views, likes and comments per topic tag from each video's latest snapshot.

    A popular tag may sit on a large share of all videos; the aggregate is
    combined on the map side, so that tag's rows never meet in one task.
    """
    latest = latest_snapshot(facts, _COUNTERS).select("video_id", *_COUNTERS)
    tagged = latest.join(video_tags(videos), "video_id", "inner")
    grouped = tagged.groupBy("tag").agg(
        F.count(F.lit(1)).alias("videos"), F.sum("total_views").alias("total_views"),
        F.sum("total_likes").alias("total_likes"), F.sum("total_comments").alias("total_comments"))
    return grouped.withColumn("like_rate", ratio("total_likes", "total_views"))


def popularity_by_speaker(facts: DataFrame, speakers: DataFrame) -> DataFrame:
    """Views, likes and comments per speaker from each video's latest snapshot.

    A video counts in full for each of its speakers, once however often the
    speaker is listed for it; names are compared as stored.
    """
    latest = latest_snapshot(facts, _COUNTERS).select("video_id", *_COUNTERS)
    named = speakers.where(F.col("speaker").isNotNull()).select("video_id", "speaker").distinct()
    return latest.join(named, "video_id").groupBy("speaker").agg(
        F.count(F.lit(1)).alias("videos"), *(F.sum(c).alias(c) for c in ("total_views", "total_likes", "total_comments")))


def sentiment_by_category(facts: DataFrame, videos: DataFrame, categories: DataFrame) -> DataFrame:
    """Share of positively rated transcripts per category of the latest snapshot."""
    latest = latest_snapshot(facts, ["category_id"]).select("video_id", "category_id")
    rated = videos.where(F.col("sentiment_rating").isin(*RATED)).select("video_id", "sentiment_rating")
    grouped = latest.join(rated, "video_id", "inner").groupBy("category_id").agg(
        F.count(F.lit(1)).alias("rated"), F.count_if(F.col("sentiment_rating") == "Positive").alias("positive"))
    names = categories.select("category_id", "category_name")
    return grouped.join(names, "category_id", "left").select(
        "category_id", "category_name", "rated", "positive", (F.col("positive") / F.col("rated")).alias("positive_share"))


def traction_trends(facts: DataFrame, deploys: DataFrame, categories: DataFrame) -> DataFrame:
    """Views and likes gained per run and category since each video's previous snapshot.

    A video's first snapshot has no gain.  One window order serves both the
    choice of a run's last fact and the look back at the previous run, so the
    facts are shuffled once, by video.
    """
    series = Window.partitionBy("video_id").orderBy("deploy_id", "video_statistics_id")
    per_run = (facts.select("video_id", "deploy_id", "video_statistics_id", "category_id", "total_views", "total_likes")
               .withColumn("next_run", F.lead("deploy_id").over(series))
               .where(F.col("next_run").isNull() | (F.col("next_run") != F.col("deploy_id"))))
    gains = per_run.withColumns({f"before_{c}": F.lag(c).over(series) for c in ("total_views", "total_likes")})
    grouped = gains.where(F.col("before_total_views").isNotNull()).groupBy("deploy_id", "category_id").agg(
        F.count(F.lit(1)).alias("videos"), F.sum(F.col("total_views") - F.col("before_total_views")).alias("views_gained"),
        F.sum(F.col("total_likes") - F.col("before_total_likes")).alias("likes_gained"),
        F.sum("before_total_views").alias("views_before"))
    return (grouped.join(deploys, "deploy_id", "left").join(categories, "category_id", "left")
            .select("deploy_id", "deployed_at", "category_id", "category_name", "videos", "views_gained", "likes_gained",
                    ratio("views_gained", "views_before").alias("growth_rate")))


def emotional_response_trends(classified: DataFrame) -> DataFrame:
    """How many viewer comments of each month (UTC) have which sentiment."""
    month = F.trunc(F.to_date("posted_at"), "month").alias("period_start")
    return (classified.groupBy(month).agg(F.count(F.lit(1)).alias("comments"), *_sentiment_counts())
            .withColumn("positive_share", F.col("positive") / F.col("comments")))


def _sentiment_counts() -> list[Column]:
    return [F.count_if(F.col("sentiment") == label).alias(label.lower()) for label in ("Positive", "Neutral", "Negative")]


def audience_response_by_topic(videos: DataFrame, classified: DataFrame) -> DataFrame:
    """Sentiment of the viewer comments on the talks about each topic (tag).

    A comment counts in full for every topic of its video.  Comments are counted
    per video before they meet the topics, so a much discussed video is one row.
    """
    response = classified.groupBy("video_id").agg(F.count("*").alias("comments"), *_sentiment_counts())
    grouped = video_tags(videos).join(response, "video_id").groupBy("tag").agg(
        F.count("*").alias("videos"), *(F.sum(name).alias(name) for name in ("comments", "positive", "neutral", "negative")))
    return grouped.withColumnRenamed("tag", "topic").withColumn("positive_share", F.col("positive") / F.col("comments"))


def sentiment_by_speaker(speakers: DataFrame, videos: DataFrame, classified: DataFrame) -> DataFrame:
    """Rated talks of each speaker, and the sentiment of the comments on their videos.

    Comments are counted per video before they meet the speakers, so a much
    discussed video is one row there.
    """
    named = speakers.where(F.col("speaker").isNotNull()).select("video_id", "speaker").distinct()
    rated = videos.where(F.col("sentiment_rating").isin(*RATED)).select(
        "video_id", F.lit(1).alias("rated"), (F.col("sentiment_rating") == "Positive").cast("int").alias("positive"))
    response = classified.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("comments"), F.count_if(F.col("sentiment") == "Positive").alias("positive_comments"),
        F.count_if(F.col("sentiment") == "Negative").alias("negative_comments"))
    counts = ["rated", "positive", "comments", "positive_comments", "negative_comments"]
    grouped = (named.join(rated.join(response, "video_id", "full_outer"), "video_id").groupBy("speaker")
               .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts]))
    return grouped.select("speaker", "rated", "positive", ratio("positive", "rated").alias("positive_share"), *counts[2:])
