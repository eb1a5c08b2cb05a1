"""Approximate and top-k statistics: distinct counts, quantiles, frequent terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidstack.functions.text import ENGLISH_STOP_WORDS, tokens
from vidstack.operators.ranking import approx_member_quantiles
from vidstack.operators.snapshots import latest_snapshot
from vidstack.sources.landing import usable_rows


def approx_distinct_videos_per_run(responses: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct videos with a usable response per run.

    Sketches merge on the map side, so each task ships one small register
    array per run, whatever the number of responses.
    """
    usable = usable_rows(responses)
    return usable.groupBy("deploy_id").agg(F.approx_count_distinct("video_id", rsd).alias("videos"))


def approx_views_quantiles(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact video count and approximate median and 90th percentile of latest
    views per category, from a mergeable quantile sketch."""
    latest = latest_snapshot(facts, ["category_id", "total_views"])
    q = approx_member_quantiles(latest, ["category_id"], "total_views", [0.5, 0.9], accuracy)
    return q.select("category_id", F.col("count").alias("videos"), F.col("q0").cast("bigint").alias("p50"),
                    F.col("q1").cast("bigint").alias("p90"))


def _top(counted: DataFrame, k: int, count_col: str, key: str) -> DataFrame:
    """The k rows with the highest count, ties by key ascending, ranked from 1.

    ``orderBy().limit(k)`` runs as a per-partition top-k, so only k rows per
    partition reach the final merge.
    """
    top = counted.orderBy(F.desc(count_col), F.asc(key)).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc(count_col), F.asc(key))))


def term_counts(texts: DataFrame, text_col: str, stop_words: frozenset[str] = ENGLISH_STOP_WORDS) -> DataFrame:
    """``count``, the occurrences of each term, and ``docs``, the rows that have it.

    Each row gives its terms, and its distinct terms once more.  The map side
    adds both up, so what is shuffled grows with the vocabulary only.
    """
    told = tokens(text_col)
    both = F.concat(*(F.transform(terms, lambda term: F.struct(term.alias("term"), F.lit(once).alias("once")))
                      for terms, once in ((told, 0), (F.array_distinct(told), 1))))
    exploded = texts.select(F.explode(both).alias("of")).select("of.*").where(~F.col("term").isin(*sorted(stop_words)))
    return exploded.groupBy("term").agg(F.count_if(F.col("once") == 0).alias("count"), F.sum("once").cast("bigint").alias("docs"))


def word_frequencies(videos: DataFrame, k: int = 100) -> DataFrame:
    """The k most frequent content words over all transcripts (word-cloud data)."""
    counted = term_counts(videos.where(F.col("transcript").isNotNull()), "transcript")
    return _top(counted, k, "count", "term").select(
        F.col("rank").cast("int"), F.col("term").alias("token"), "count", "docs")


def heavy_hitter_terms(segments: DataFrame, k: int = 50) -> DataFrame:
    """The k most frequent terms over all caption segments, stop words kept.

    Copies of a segment count once.  Counting is exact: per-partition partial
    counts are merged after one shuffle keyed by term, which is already
    bounded by the vocabulary, so no sketch error is needed.
    """
    segs = segments.where(F.col("text").isNotNull()).dropDuplicates(["video_id", "lang", "pos"])
    counted = segs.select(F.explode(tokens("text")).alias("term")).groupBy("term").agg(F.count("*").alias("count"))
    return _top(counted, k, "count", "term").select("term", "count")
