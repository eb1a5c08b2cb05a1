"""Per-video attribute jobs: lengths, dates, durations, codes, star join."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidstack.functions.dates import DEFAULT_AS_OF, date_id, days_since, parse_published as parse_ts
from vidstack.functions.durations import clock_seconds, iso_seconds
from vidstack.operators import features
from vidstack.operators.naive_bayes import pending_sentiment as pending_op
from vidstack.sources.tables import Tables


def title_length(spark: SparkSession, root: str) -> DataFrame:
    videos = Tables(spark, root).videos
    return videos.select("video_id", features.title_length("title").alias("title_length"))


def date_parts(spark: SparkSession, root: str) -> DataFrame:
    videos = Tables(spark, root).videos
    return videos.select("video_id", F.year("published_date").alias("year"),
                         F.month("published_date").alias("month"), F.dayofmonth("published_date").alias("day"))


def days_since_published(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    videos = Tables(spark, root).videos
    return videos.select("video_id", days_since("published_date", as_of).alias("days"))


def calendar_dim(spark: SparkSession, root: str) -> DataFrame:
    """One row per day from the earliest first to the latest last day of the stored bounds, keys from 1."""
    bounds = Tables(spark, root).calendar_bounds.agg(F.min("first_day").alias("first"), F.max("last_day").alias("last"))
    days = bounds.where("first <= last").select("first", F.explode(F.sequence("first", "last")).alias("day"))
    return days.select((F.date_diff("day", "first") + 1).alias("date_id"), F.year("day").alias("year"),
                       F.month("day").alias("month"), F.dayofmonth("day").alias("day"))


def lookup_date_id(spark: SparkSession, root: str) -> DataFrame:
    """The calendar key of each video's publication day (computed, not joined)."""
    videos = Tables(spark, root).videos
    return videos.select("video_id", date_id("published_date").alias("date_id"))


def parse_published(spark: SparkSession, root: str) -> DataFrame:
    raw = Tables(spark, root).raw_metadata
    stamps = raw.where(F.col("published_at").isNotNull()).select("published_at").distinct()
    return stamps.select("published_at", parse_ts("published_at").alias("published"))


def duration_seconds_clock(spark: SparkSession, root: str) -> DataFrame:
    raw = Tables(spark, root).raw_metadata
    return raw.select("duration").distinct().select("duration", clock_seconds("duration").alias("seconds"))


def duration_seconds_iso(spark: SparkSession, root: str) -> DataFrame:
    videos = Tables(spark, root).videos
    return videos.select("duration").distinct().select("duration", iso_seconds("duration").alias("seconds"))


def split_by_tag(spark: SparkSession, root: str, pattern: str = "ted") -> DataFrame:
    return features.split_by_tag(Tables(spark, root).raw_metadata, pattern)


def label_encode(spark: SparkSession, root: str) -> DataFrame:
    return features.label_encode(Tables(spark, root).raw_metadata)


def pending_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return pending_op(Tables(spark, root).videos)


def star_join(spark: SparkSession, root: str) -> DataFrame:
    """Facts with their video, run and category, for reporting.

    The run and category dimensions are a few dozen rows, so the planner
    broadcasts them; the video join shuffles on video_id unless AQE finds
    the video side small at runtime.
    """
    t = Tables(spark, root)
    facts = t.video_stats
    joined = (facts.join(t.videos.select("video_id", "title", "published_date"), "video_id", "inner")
              .join(t.deploys.select("deploy_id", "deployed_at"), "deploy_id", "inner")
              .join(t.categories.select("category_id", "category_name").dropDuplicates(["category_id"]),
                    "category_id", "left"))
    return joined.select("video_statistics_id", "video_id", "deploy_id", "deployed_at", "title", "published_date",
                         "category_id", "category_name", "total_views", "total_likes", "total_comments")


# Reference SQL (DuckDB dialect, tables registered as views by name, session
# zone UTC) stating what the jobs above return.

TITLE_LENGTH_SQL = "SELECT video_id, CAST(length(title) AS INTEGER) AS title_length FROM videos"

DATE_PARTS_SQL = """
SELECT video_id, CAST(year(published_date) AS INTEGER) AS year, CAST(month(published_date) AS INTEGER) AS month,
       CAST(day(published_date) AS INTEGER) AS day FROM videos
"""

DAYS_SINCE_PUBLISHED_SQL = """
SELECT video_id, CASE WHEN d = 0 THEN 1 ELSE d END AS days FROM (
  SELECT video_id, CAST(floor((epoch_us(TIMESTAMP '2024-01-31 00:00:00') - epoch_us(published_date))
                               / 86400000000.0) AS BIGINT) AS d FROM videos)
"""

LOOKUP_DATE_ID_SQL = """
WITH dates AS (
  SELECT CAST(row_number() OVER (ORDER BY d) AS INTEGER) AS date_id, year(d) AS y, month(d) AS m, day(d) AS dd
  FROM (SELECT unnest(generate_series(DATE '2010-01-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS d))
SELECT v.video_id, dates.date_id FROM videos v LEFT JOIN dates
  ON dates.y = year(v.published_date) AND dates.m = month(v.published_date) AND dates.dd = day(v.published_date)
"""

PARSE_PUBLISHED_SQL = """
SELECT published_at,
       CASE WHEN regexp_full_match(published_at, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}Z')
            THEN try_strptime(published_at, '%Y-%m-%dT%H:%M:%SZ') END AS published
FROM (SELECT DISTINCT published_at FROM raw_metadata WHERE published_at IS NOT NULL)
"""

DURATION_SECONDS_CLOCK_SQL = """
SELECT duration, CASE
  WHEN duration IS NULL OR duration = '' THEN 0
  WHEN regexp_full_match(duration, 'PT(\\d+H)?(\\d+M)?(\\d+S)?') AND duration <> 'PT' THEN
      coalesce(TRY_CAST(nullif(regexp_extract(duration, '(\\d+)H', 1), '') AS BIGINT), 0) * 3600
    + coalesce(TRY_CAST(nullif(regexp_extract(duration, '(\\d+)M', 1), '') AS BIGINT), 0) * 60
    + coalesce(TRY_CAST(nullif(regexp_extract(duration, '(\\d+)S', 1), '') AS BIGINT), 0)
  END AS seconds
FROM (SELECT DISTINCT duration FROM raw_metadata)
"""

DURATION_SECONDS_ISO_SQL = """
WITH d AS (SELECT DISTINCT duration FROM videos),
p AS (
  SELECT duration,
    regexp_full_match(duration,
      'P(\\d+(\\.\\d+)?W)?(\\d+(\\.\\d+)?D)?(T(\\d+(\\.\\d+)?H)?(\\d+(\\.\\d+)?M)?(\\d+(\\.\\d+)?S)?)?')
      AND duration NOT IN ('P', 'PT') AND NOT ends_with(duration, 'T') AS shape_ok,
    regexp_extract(duration, '(\\d+(\\.\\d+)?)W', 1) AS w, regexp_extract(duration, '(\\d+(\\.\\d+)?)D', 1) AS dd,
    regexp_extract(duration, '(\\d+(\\.\\d+)?)H', 1) AS h, regexp_extract(duration, '(\\d+(\\.\\d+)?)M', 1) AS m,
    regexp_extract(duration, '(\\d+(\\.\\d+)?)S', 1) AS s
  FROM d)
SELECT duration, CASE WHEN shape_ok AND NOT regexp_matches(duration, '\\.\\d+[WDHMS].*\\d')
  THEN coalesce(TRY_CAST(nullif(w, '') AS DOUBLE), 0) * 604800 + coalesce(TRY_CAST(nullif(dd, '') AS DOUBLE), 0) * 86400
     + coalesce(TRY_CAST(nullif(h, '') AS DOUBLE), 0) * 3600 + coalesce(TRY_CAST(nullif(m, '') AS DOUBLE), 0) * 60
     + coalesce(TRY_CAST(nullif(s, '') AS DOUBLE), 0) END AS seconds
FROM p
"""

SPLIT_BY_TAG_SQL = """
SELECT video_id, tags, coalesce(contains(lower(tags), 'ted'), false) AS matched FROM raw_metadata
"""

PENDING_SENTIMENT_SQL = """
SELECT video_id, transcript FROM videos
WHERE sentiment_rating IS NULL AND transcript IS NOT NULL AND transcript <> ''
"""

STAR_JOIN_SQL = """
SELECT f.video_statistics_id, f.video_id, f.deploy_id, d.deployed_at, v.title, v.published_date, f.category_id,
       c.category_name, f.total_views, f.total_likes, f.total_comments
FROM video_stats f JOIN videos v ON v.video_id = f.video_id JOIN deploys d ON d.deploy_id = f.deploy_id
LEFT JOIN categories c ON c.category_id = f.category_id
"""

LABEL_ENCODE_SQL = """
SELECT 'category_id' AS field, CAST(category_id AS VARCHAR) AS value,
       CAST(dense_rank() OVER (ORDER BY category_id) - 1 AS BIGINT) AS code
FROM (SELECT DISTINCT category_id FROM raw_metadata WHERE category_id IS NOT NULL)
UNION ALL
SELECT 'tags', tags, CAST(dense_rank() OVER (ORDER BY tags COLLATE "C") - 1 AS BIGINT)
FROM (SELECT DISTINCT tags FROM raw_metadata WHERE tags IS NOT NULL AND tags NOT IN ('', 'NA'))
"""

CALENDAR_DIM_SQL = """
WITH bounds AS (SELECT min(first_day) AS first, max(last_day) AS last FROM calendar_bounds),
days AS (SELECT first, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS d FROM bounds)
SELECT CAST(date_diff('day', first, d) + 1 AS INTEGER) AS date_id, CAST(year(d) AS INTEGER) AS year,
       CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day
FROM days
"""
