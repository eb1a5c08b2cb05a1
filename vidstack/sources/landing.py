"""Landed inputs of a run: the id listing, metadata responses and caption segments.

The fetchers themselves (directory listing, HTTP API, caption service) run
outside Spark and land their raw output as tables; everything from there on is
a Spark job: validation, parsing, de-duplication and assembly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vidstack.functions.dates import parse_published

VIDEO_ID_LENGTH = 11

# Shape of a metadata response body.  Counters and categoryId are JSON strings,
# so they are read as text and converted afterwards; the extra column catches
# bodies that are not valid JSON.
RESPONSE_BODY_SCHEMA = (
    "items array<struct<"
    "snippet: struct<title: string, publishedAt: string, categoryId: string, tags: array<string>>, "
    "contentDetails: struct<duration: string>, "
    "statistics: struct<viewCount: string, likeCount: string, commentCount: string>>>, "
    "_corrupt string"
)
_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"}

FLAT_COLUMNS = ["video_id", "deploy_id", "fetched_at", "title", "published_at", "category_id", "tags",
                "duration", "views", "likes", "comments"]


def valid_id(col: str | Column) -> Column:
    """A video id has exactly 11 characters (code points)."""
    return F.length(F.col(col) if isinstance(col, str) else col) == VIDEO_ID_LENGTH


def read_listing_text(spark: SparkSession, path: str) -> DataFrame:
    """A landed listing written as one relative path per line."""
    return spark.read.text(path).select(F.col("value").alias("path"))


def discover_video_ids(listing: DataFrame) -> DataFrame:
    """Distinct ids of the listed files: the last path component, exactly 11 characters."""
    names = listing.select(F.substring_index("path", "/", -1).alias("video_id"))
    return names.where(valid_id("video_id")).distinct()


def invalid_listing_names(listing: DataFrame) -> DataFrame:
    """Listed names that are not video ids, with how often each was listed."""
    names = listing.select(F.substring_index("path", "/", -1).alias("name"))
    return names.where(~valid_id("name")).groupBy("name").agg(F.count(F.lit(1)).alias("listed"))


def parse_responses(responses: DataFrame) -> DataFrame:
    """Each landed response with its parsed body, a usability flag and, for
    unusable rows, the first reason it fails."""
    parsed = responses.withColumn("_doc", F.from_json("body", RESPONSE_BODY_SCHEMA, _JSON_OPTIONS))
    # A corrupt-record hit may also be a well-formed document of another
    # shape; only those rows are re-checked with a full JSON parse.
    bad_json = F.col("body").isNull() | F.when(
        F.col("_doc._corrupt").isNotNull(), F.try_parse_json("body").isNull()).otherwise(F.lit(False))
    # Both parsers stop after the first value; in brackets, anything behind it breaks the array or adds to it.
    values = F.json_array_length(F.concat(F.lit("["), F.col("body"), F.lit("]")))
    bad_json |= F.coalesce(values != 1, F.lit(True))
    no_items = F.coalesce(F.size("_doc.items") <= 0, F.lit(True))
    reason = (F.when(~valid_id("video_id"), "bad_id")
              .when(F.col("status") != 200, "http_status")
              .when(bad_json, "bad_json")
              .when(no_items, "no_items"))
    return parsed.withColumn("reason", reason)


def _first_item_fields() -> list[Column]:
    item = F.get(F.col("_doc.items"), 0)
    snippet, stats = item["snippet"], item["statistics"]
    return [
        "video_id", "deploy_id", "fetched_at",
        snippet["title"].alias("title"),
        parse_published(snippet["publishedAt"]).alias("published_at"),
        snippet["categoryId"].try_cast("int").alias("category_id"),
        F.coalesce(snippet["tags"], F.array().cast("array<string>")).alias("tags"),
        F.coalesce(item["contentDetails"]["duration"], F.lit("N/A")).alias("duration"),
        stats["viewCount"].try_cast("bigint").alias("views"),
        stats["likeCount"].try_cast("bigint").alias("likes"),
        stats["commentCount"].try_cast("bigint").alias("comments"),
    ]


def usable_rows(responses: DataFrame) -> DataFrame:
    """Typed metadata rows of every usable response (before de-duplication)."""
    parsed = parse_responses(responses)
    return parsed.where(F.col("reason").isNull()).select(*_first_item_fields())


def newest_per_run(rows: DataFrame) -> DataFrame:
    """One row per (video_id, deploy_id): the latest fetched_at wins."""
    rest = [c for c in FLAT_COLUMNS if c not in ("video_id", "deploy_id", "fetched_at")]
    best = rows.groupBy("video_id", "deploy_id").agg(F.max(F.struct("fetched_at", *rest)).alias("_b"))
    return best.select("video_id", "deploy_id", *[F.col(f"_b.{c}").alias(c) for c in ["fetched_at"] + rest])


def flatten_responses(responses: DataFrame) -> DataFrame:
    """One typed metadata row per video and run from the landed responses."""
    return newest_per_run(usable_rows(responses))


def quarantine_responses(responses: DataFrame) -> DataFrame:
    """Every unusable landed response (repeats included) with its first failing reason."""
    parsed = parse_responses(responses)
    return parsed.where(F.col("reason").isNotNull()).select("video_id", "deploy_id", "status", "fetched_at", "reason")


def join_tags(flat: DataFrame) -> DataFrame:
    """The tag list as stored text: joined with ', ', '' when empty."""
    return flat.select("video_id", "deploy_id", F.array_join("tags", ", ").alias("tags_text"))


# Segments per first-level chunk when assembling transcripts; bounds the work
# of one task even for a video that holds a large share of all segments.
TRANSCRIPT_CHUNK = 4096


def transcript_chunks(segments: DataFrame, lang: str = "en", chunk: int = TRANSCRIPT_CHUNK) -> DataFrame:
    """Each video's segments joined in pos order within fixed pos ranges.

    One row per (video_id, chunk) with the joined text and its segment count.
    Copies of a segment (same video, lang and pos) count once.  Segments are
    dealt to tasks by video and range, however they come in, so many tasks
    share a long transcript here; consumers that can read a transcript in order
    (or one that would exceed a single cell's 2 GB limit) can use the chunks
    directly.
    """
    kept = segments.where((F.col("lang") == lang) & F.col("text").isNotNull()).select(
        "video_id", "pos", "text", F.floor(F.col("pos") / F.lit(chunk)).alias("chunk"))
    # Grouping alone would keep partitions by video, as a join leaves them, with a long transcript in one.
    segs = kept.repartition("video_id", "chunk").dropDuplicates(["video_id", "chunk", "pos"])
    chunks = segs.groupBy("video_id", "chunk").agg(F.sort_array(F.collect_list(F.struct("pos", "text"))).alias("_p"))
    return chunks.select("video_id", "chunk", F.array_join(F.transform("_p", lambda p: p["text"]), " ").alias("text"),
                         F.size("_p").cast("bigint").alias("n_segments"))


def assemble_transcripts(segments: DataFrame, lang: str = "en", chunk: int = TRANSCRIPT_CHUNK) -> DataFrame:
    """Join each video's segments in ascending pos with one space.

    Two-level assembly: :func:`transcript_chunks`, then the ordered chunks per
    video.  Texts are kept exactly as stored, empty ones included.
    """
    chunks = transcript_chunks(segments, lang, chunk)
    per_video = chunks.groupBy("video_id").agg(
        F.sort_array(F.collect_list(F.struct("chunk", "text", "n_segments"))).alias("_chunks"))
    return per_video.select(
        "video_id",
        F.array_join(F.transform("_chunks", lambda c: c["text"]), " ").alias("transcript"),
        F.aggregate("_chunks", F.lit(0).cast("bigint"), lambda acc, c: acc + c["n_segments"]).alias("n_segments"))
