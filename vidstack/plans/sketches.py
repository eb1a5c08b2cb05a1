"""Approximate and top-k jobs: distinct videos per run, quantiles, frequent terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vidstack.functions.text import ENGLISH_STOP_WORDS
from vidstack.operators import sketches as ops
from vidstack.sources.tables import Tables


def approx_distinct_videos_per_run(spark: SparkSession, root: str) -> DataFrame:
    return ops.approx_distinct_videos_per_run(Tables(spark, root).api_responses)


def approx_views_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return ops.approx_views_quantiles(Tables(spark, root).video_stats)


def heavy_hitter_terms(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    return ops.heavy_hitter_terms(Tables(spark, root).transcript_segments, k)


def word_frequencies(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    return ops.word_frequencies(Tables(spark, root).videos, k)


# Reference SQL (DuckDB dialect, tables registered as views by name) stating
# what the exact top-k jobs above return.

_TOKENS = "regexp_extract_all(lower({col}), '[\\p{{L}}\\p{{N}}_]{{2,}}')"
_STOP_LIST = ", ".join(f"'{w}'" for w in sorted(ENGLISH_STOP_WORDS))

WORD_FREQUENCIES_SQL = f"""
WITH toks AS (
  SELECT video_id, unnest({_TOKENS.format(col="transcript")}) AS token FROM videos WHERE transcript IS NOT NULL),
counted AS (SELECT token, count(*) AS count, count(DISTINCT video_id) AS docs FROM toks
            WHERE token NOT IN ({_STOP_LIST}) GROUP BY token)
SELECT CAST(row_number() OVER (ORDER BY count DESC, token) AS INTEGER) AS rank, token, count, docs
FROM counted ORDER BY count DESC, token LIMIT 100
"""

HEAVY_HITTER_TERMS_SQL = f"""
WITH segs AS (SELECT DISTINCT video_id, lang, pos, text FROM transcript_segments WHERE text IS NOT NULL),
counted AS (SELECT term, count(*) AS count FROM (SELECT unnest({_TOKENS.format(col="text")}) AS term FROM segs)
            GROUP BY term)
SELECT term, count FROM counted ORDER BY count DESC, term LIMIT 50
"""
