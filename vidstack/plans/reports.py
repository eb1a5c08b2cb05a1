"""Report jobs over the warehouse: rankings, averages, trends."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from vidstack.functions.dates import DEFAULT_AS_OF
from vidstack.operators import reports as ops
from vidstack.operators import snapshots
from vidstack.operators.features import engagement_ratios as ratios_op
from vidstack.sources.tables import Tables


def top_liked(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k most liked videos by their latest snapshot."""
    t = Tables(spark, root)
    return ops.top_by(t.video_stats, t.videos, "total_likes", k)


def top_viewed(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k most viewed videos by their latest snapshot."""
    t = Tables(spark, root)
    return ops.top_by(t.video_stats, t.videos, "total_views", k)


def average_views(spark: SparkSession, root: str) -> DataFrame:
    return ops.average_views(Tables(spark, root).video_stats)


def videos_per_week(spark: SparkSession, root: str) -> DataFrame:
    return ops.videos_per_week(Tables(spark, root).videos)


def average_duration(spark: SparkSession, root: str) -> DataFrame:
    return ops.average_duration(Tables(spark, root).videos)


def label_counts(spark: SparkSession, root: str) -> DataFrame:
    return ops.label_counts(Tables(spark, root).video_stats)


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.latest_snapshot(Tables(spark, root).video_stats)


def latest_deploy(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.latest_deploy(Tables(spark, root).deploys)


def engagement_ratios(spark: SparkSession, root: str) -> DataFrame:
    facts = Tables(spark, root).video_stats
    return ratios_op(snapshots.latest_snapshot(facts, ["total_views", "total_likes", "total_comments"]))


def popularity_trends(spark: SparkSession, root: str, categories_filter: list[int] | None = None) -> DataFrame:
    t = Tables(spark, root)
    return ops.popularity_trends(t.video_stats, t.categories, categories_filter)


def popularity_by_year(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ops.popularity_by_year(t.video_stats, t.videos)


def view_velocity(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return ops.view_velocity(t.video_stats, t.videos, as_of)


def sentiment_trends(spark: SparkSession, root: str, period: str = "month") -> DataFrame:
    return ops.sentiment_trends(Tables(spark, root).videos, period)


def topic_resonance(spark: SparkSession, root: str) -> DataFrame:
    return ops.topic_resonance(Tables(spark, root).videos)


def popularity_by_tag(spark: SparkSession, root: str) -> DataFrame:
    """Views, likes and comments per topic tag from latest snapshots."""
    t = Tables(spark, root)
    return ops.popularity_by_tag(t.video_stats, t.videos)


def popularity_by_speaker(spark: SparkSession, root: str) -> DataFrame:
    """Views, likes and comments per speaker from latest snapshots."""
    t = Tables(spark, root)
    return ops.popularity_by_speaker(t.video_stats, t.speakers)


def sentiment_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Share of positive transcripts per category of each video's latest snapshot."""
    t = Tables(spark, root)
    return ops.sentiment_by_category(t.video_stats, t.videos, t.categories)


def weekly_growth(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return snapshots.weekly_growth(t.video_stats, t.deploys, as_of)


def traction_trends(spark: SparkSession, root: str) -> DataFrame:
    """Which kinds of talk gain the most views and likes from run to run."""
    t = Tables(spark, root)
    return ops.traction_trends(t.video_stats, t.deploys, t.categories)


# Reference SQL (DuckDB dialect, tables registered as views by name, session
# zone UTC) stating what the report jobs above return.

LATEST_SNAPSHOT_SQL = """
SELECT video_statistics_id, date_id, video_id, category_id, deploy_id, total_views, total_likes,
       total_comments, popularity_score, previous_week_views, previous_week_likes
FROM (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY deploy_id DESC, video_statistics_id DESC) rn
      FROM video_stats) WHERE rn = 1
"""

_TOP_SQL = """
WITH latest AS ({latest})
SELECT CAST(row_number() OVER (ORDER BY l.{m} DESC, l.video_id) AS INTEGER) AS rank, l.video_id, v.title,
       l.{m}, CAST(DATE '2010-01-01' + (l.date_id - 1) AS DATE) AS published_day
FROM latest l JOIN videos v ON v.video_id = l.video_id
WHERE l.date_id BETWEEN 1 AND 5844
ORDER BY l.{m} DESC, l.video_id LIMIT 5
"""
TOP_LIKED_SQL = _TOP_SQL.format(latest=LATEST_SNAPSHOT_SQL, m="total_likes")
TOP_VIEWED_SQL = _TOP_SQL.format(latest=LATEST_SNAPSHOT_SQL, m="total_views")

AVERAGE_VIEWS_SQL = """
SELECT CAST(round_even(avg(CAST(total_views AS HUGEINT)), 0) AS BIGINT) AS average_views FROM video_stats
"""

VIDEOS_PER_WEEK_SQL = """
SELECT year, week, CAST(year AS VARCHAR) || '-W' || CAST(week AS VARCHAR) AS year_week, videos FROM (
  SELECT CAST(year(published_date) AS INTEGER) AS year, CAST(weekofyear(published_date) AS INTEGER) AS week,
         count(*) AS videos
  FROM videos GROUP BY 1, 2)
ORDER BY year DESC NULLS LAST, week DESC NULLS LAST
"""

LABEL_COUNTS_SQL = f"""
SELECT popularity_score, count(*) AS videos FROM ({LATEST_SNAPSHOT_SQL})
GROUP BY popularity_score ORDER BY videos DESC, popularity_score NULLS FIRST
"""

LATEST_DEPLOY_SQL = """
SELECT max(deploy_id) AS deploy_id, arg_max(deployed_at, deploy_id) AS deployed_at FROM deploys
"""

ENGAGEMENT_RATIOS_SQL = f"""
SELECT video_id,
       CASE WHEN total_views <> 0 THEN total_likes / total_views END AS likes_to_views,
       CASE WHEN total_views <> 0 THEN total_comments / total_views END AS comments_to_views
FROM ({LATEST_SNAPSHOT_SQL})
"""

POPULARITY_TRENDS_SQL = f"""
SELECT l.category_id, c.category_name, count(*) AS videos, sum(total_views) AS total_views,
       sum(total_likes) AS total_likes, sum(total_comments) AS total_comments, avg(total_views) AS avg_views
FROM ({LATEST_SNAPSHOT_SQL}) l LEFT JOIN categories c ON c.category_id = l.category_id
GROUP BY l.category_id, c.category_name
"""

POPULARITY_BY_YEAR_SQL = f"""
SELECT CAST(year(v.published_date) AS INTEGER) AS year, count(*) AS videos, sum(total_views) AS total_views,
       sum(total_likes) AS total_likes, sum(total_comments) AS total_comments,
       CASE WHEN sum(total_views) <> 0 THEN sum(total_likes) / sum(total_views) END AS like_rate
FROM ({LATEST_SNAPSHOT_SQL}) l JOIN videos v ON v.video_id = l.video_id
GROUP BY 1
"""

VIEW_VELOCITY_SQL = f"""
WITH j AS (
  SELECT l.video_id, l.total_views,
         CAST(floor((epoch_us(TIMESTAMP '2024-01-31 00:00:00') - epoch_us(v.published_date)) / 86400000000.0)
              AS BIGINT) AS d
  FROM ({LATEST_SNAPSHOT_SQL}) l JOIN videos v ON v.video_id = l.video_id)
SELECT video_id, total_views, CASE WHEN d = 0 THEN 1 ELSE d END AS days,
       CASE WHEN (CASE WHEN d = 0 THEN 1 ELSE d END) > 0
            THEN total_views / (CASE WHEN d = 0 THEN 1 ELSE d END) END AS views_per_day
FROM j
"""

SENTIMENT_TRENDS_SQL = """
SELECT CAST(date_trunc('month', published_date) AS DATE) AS period_start, count(*) AS rated,
       count(*) FILTER (WHERE sentiment_rating = 'Positive') AS positive,
       count(*) FILTER (WHERE sentiment_rating = 'Negative') AS negative,
       (count(*) FILTER (WHERE sentiment_rating = 'Positive')) / count(*) AS positive_share
FROM videos WHERE sentiment_rating IN ('Positive', 'Negative') AND published_date IS NOT NULL GROUP BY 1
"""

TOPIC_RESONANCE_SQL = """
WITH t AS (
  SELECT DISTINCT video_id, sentiment_rating,
         lower(regexp_replace(unnest(string_split(coalesce(tags, ''), ',')), '^\\s+|\\s+$', '', 'g')) AS tag
  FROM videos WHERE sentiment_rating IN ('Positive', 'Negative'))
SELECT tag, count(*) AS rated, count(*) FILTER (WHERE sentiment_rating = 'Positive') AS positive,
       (count(*) FILTER (WHERE sentiment_rating = 'Positive')) / count(*) AS positive_share
FROM t WHERE tag <> '' GROUP BY tag
"""

POPULARITY_BY_TAG_SQL = f"""
WITH tags AS (
  SELECT DISTINCT video_id,
         lower(regexp_replace(unnest(string_split(coalesce(tags, ''), ',')), '^\\s+|\\s+$', '', 'g')) AS tag
  FROM videos)
SELECT t.tag, count(*) AS videos, sum(l.total_views) AS total_views, sum(l.total_likes) AS total_likes,
       sum(l.total_comments) AS total_comments,
       CASE WHEN sum(l.total_views) <> 0 THEN sum(l.total_likes) / sum(l.total_views) END AS like_rate
FROM ({LATEST_SNAPSHOT_SQL}) l JOIN tags t ON t.video_id = l.video_id
WHERE t.tag <> '' GROUP BY t.tag
"""

POPULARITY_BY_SPEAKER_SQL = f"""
SELECT s.speaker, count(*) AS videos, sum(l.total_views) AS total_views, sum(l.total_likes) AS total_likes,
       sum(l.total_comments) AS total_comments
FROM ({LATEST_SNAPSHOT_SQL}) l
JOIN (SELECT DISTINCT video_id, speaker FROM speakers WHERE speaker IS NOT NULL) s ON s.video_id = l.video_id
GROUP BY s.speaker
"""

SENTIMENT_BY_CATEGORY_SQL = f"""
SELECT l.category_id, c.category_name, count(*) AS rated,
       count(*) FILTER (WHERE v.sentiment_rating = 'Positive') AS positive,
       (count(*) FILTER (WHERE v.sentiment_rating = 'Positive')) / count(*) AS positive_share
FROM ({LATEST_SNAPSHOT_SQL}) l JOIN videos v ON v.video_id = l.video_id
LEFT JOIN categories c ON c.category_id = l.category_id
WHERE v.sentiment_rating IN ('Positive', 'Negative')
GROUP BY l.category_id, c.category_name
"""

AVERAGE_DURATION_SQL = """
WITH d AS (
  SELECT duration,
    regexp_full_match(duration,
      'P(\\d+(\\.\\d+)?W)?(\\d+(\\.\\d+)?D)?(T(\\d+(\\.\\d+)?H)?(\\d+(\\.\\d+)?M)?(\\d+(\\.\\d+)?S)?)?')
      AND duration NOT IN ('P', 'PT') AND NOT ends_with(duration, 'T')
      AND NOT regexp_matches(duration, '\\.\\d+[WDHMS].*\\d') AS ok,
    coalesce(TRY_CAST(nullif(regexp_extract(duration, '(\\d+(\\.\\d+)?)W', 1), '') AS DOUBLE), 0) * 604800
    + coalesce(TRY_CAST(nullif(regexp_extract(duration, '(\\d+(\\.\\d+)?)D', 1), '') AS DOUBLE), 0) * 86400
    + coalesce(TRY_CAST(nullif(regexp_extract(duration, '(\\d+(\\.\\d+)?)H', 1), '') AS DOUBLE), 0) * 3600
    + coalesce(TRY_CAST(nullif(regexp_extract(duration, '(\\d+(\\.\\d+)?)M', 1), '') AS DOUBLE), 0) * 60
    + coalesce(TRY_CAST(nullif(regexp_extract(duration, '(\\d+(\\.\\d+)?)S', 1), '') AS DOUBLE), 0) AS secs
  FROM videos),
a AS (SELECT avg(secs) FILTER (WHERE ok) AS avg_seconds FROM d)
SELECT avg_seconds, CAST(floor(avg_seconds / 60) AS BIGINT) AS minutes,
       CAST(floor(avg_seconds - 60 * floor(avg_seconds / 60)) AS BIGINT) AS seconds FROM a
"""

TRACTION_TRENDS_SQL = """
WITH per_run AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY video_id, deploy_id ORDER BY video_statistics_id DESC) AS rn
                 FROM video_stats) WHERE rn = 1),
gains AS (
  SELECT *, lag(total_views) OVER w AS views_before, lag(total_likes) OVER w AS likes_before
  FROM per_run WINDOW w AS (PARTITION BY video_id ORDER BY deploy_id))
SELECT g.deploy_id, d.deployed_at, g.category_id, c.category_name, count(*) AS videos,
       CAST(sum(total_views - views_before) AS BIGINT) AS views_gained,
       CAST(sum(total_likes - likes_before) AS BIGINT) AS likes_gained,
       CASE WHEN sum(views_before) <> 0 THEN sum(total_views - views_before) / sum(views_before) END AS growth_rate
FROM gains g LEFT JOIN deploys d ON d.deploy_id = g.deploy_id LEFT JOIN categories c ON c.category_id = g.category_id
WHERE views_before IS NOT NULL
GROUP BY g.deploy_id, d.deployed_at, g.category_id, c.category_name
"""
