"""Schemas of the warehouse and landing tables, and typed readers for them.

Every reader passes an explicit schema so no job depends on inference, and
every table is Parquet so filters and column pruning reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType, DoubleType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampNTZType, TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CATEGORIES = _schema(("category_id", IntegerType()), ("category_name", StringType()))

DEPLOYS = _schema(("deploy_id", IntegerType()), ("deployed_at", TimestampType()))

VIDEOS = _schema(
    ("video_id", StringType()), ("title", StringType()), ("published_date", TimestampNTZType()),
    ("tags", StringType()), ("duration", StringType()), ("sentiment_rating", StringType()),
    ("transcript", StringType()),
)

VIDEO_STATS = _schema(
    ("video_statistics_id", LongType()), ("date_id", IntegerType()), ("video_id", StringType()),
    ("category_id", IntegerType()), ("deploy_id", IntegerType()), ("total_views", LongType()),
    ("total_likes", LongType()), ("total_comments", LongType()), ("popularity_score", StringType()),
    ("previous_week_views", LongType()), ("previous_week_likes", LongType()),
)

API_RESPONSES = _schema(
    ("video_id", StringType()), ("deploy_id", IntegerType()), ("status", IntegerType()),
    ("fetched_at", TimestampType()), ("body", StringType()),
)

TRANSCRIPT_SEGMENTS = _schema(
    ("video_id", StringType()), ("lang", StringType()), ("pos", IntegerType()), ("text", StringType()),
)

ID_LISTING = _schema(("path", StringType()), ("listed_at", TimestampType()))

RAW_METADATA = _schema(
    ("video_id", StringType()), ("title", StringType()), ("tags", StringType()), ("views", LongType()),
    ("likes", DoubleType()), ("dislikes", DoubleType()), ("comment_count", DoubleType()),
    ("published_at", StringType()), ("duration", StringType()), ("category_id", IntegerType()),
)

LABELLED_TRANSCRIPTS = _schema(("doc_id", LongType()), ("transcript", StringType()), ("label", IntegerType()))

# The typed metadata row extracted from one landed response.
FLAT_RESPONSE = _schema(
    ("video_id", StringType()), ("deploy_id", IntegerType()), ("fetched_at", TimestampType()),
    ("title", StringType()), ("published_at", TimestampNTZType()), ("category_id", IntegerType()),
    ("tags", ArrayType(StringType())), ("duration", StringType()), ("views", LongType()),
    ("likes", LongType()), ("comments", LongType()),
)

# The clean feature table written by the offline cleaning job.
CLEAN_DATASET = _schema(
    ("title", StringType()), ("title_length", IntegerType()), ("views", LongType()),
    ("likes_to_views", DoubleType()), ("likes", DoubleType()), ("comment_count", DoubleType()),
    ("comment_to_views", DoubleType()), ("duration_seconds", LongType()),
    ("days_since_published", LongType()), ("published_Year", IntegerType()),
    ("published_Month", IntegerType()), ("published_Day", IntegerType()),
    ("gecodeerde_categorie", LongType()), ("gecodeerde_tags", LongType()),
)

REJECTS = _schema(
    ("target", StringType()), ("video_id", StringType()), ("deploy_id", IntegerType()), ("reason", StringType()),
)

QUARANTINE = _schema(
    ("video_id", StringType()), ("deploy_id", IntegerType()), ("status", IntegerType()),
    ("fetched_at", TimestampType()), ("reason", StringType()),
)

SCHEMAS: dict[str, StructType] = {
    "categories": CATEGORIES,
    "deploys": DEPLOYS,
    "videos": VIDEOS,
    "video_stats": VIDEO_STATS,
    "api_responses": API_RESPONSES,
    "transcript_segments": TRANSCRIPT_SEGMENTS,
    "id_listing": ID_LISTING,
    "raw_metadata": RAW_METADATA,
    "labelled_transcripts": LABELLED_TRANSCRIPTS,
    "speakers": StructType().add("video_id", "string").add("speaker", "string"),
    "calendar_bounds": StructType().add("first_day", "date").add("last_day", "date"),
    "descriptions": StructType().add("video_id", "string").add("description", "string"),
    "comments": (StructType().add("comment_id", "long").add("video_id", "string").add("posted_at", "timestamp")
                 .add("text", "string")),
}

def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the known tables from ``root`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Typed access to the tables of one folder (landing zone plus warehouse state)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
