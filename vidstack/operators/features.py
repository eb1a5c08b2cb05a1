"""Feature derivation: tag split, ratios, title length, label codes, scaling and
the offline cleaning job that turns the metadata export into model input."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidstack.functions.dates import DEFAULT_AS_OF, days_since, parse_published
from vidstack.functions.durations import clock_seconds
from vidstack.operators.profiling import drop_missing
from vidstack.operators.ranking import dense_codes
from vidstack.session import checkpoint_root

# The four features the popularity clustering uses, in model order.
POPULARITY_FEATURES = ["likes_to_views", "title_length", "days_since_published", "published_year"]
# The twelve features of the offline clustering of the clean table, in model order.
CLEAN_FEATURES = [
    "views", "likes", "duration_seconds", "published_Year", "published_Month", "published_Day",
    "gecodeerde_categorie", "gecodeerde_tags", "title_length", "likes_to_views", "comment_to_views",
    "days_since_published",
]


def tag_match(col: str | Column, pattern: str = "ted") -> Column:
    """Case-insensitive substring match; NULL text counts as no match."""
    text = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.lower(text).contains(pattern.lower()), F.lit(False))


def split_by_tag(df: DataFrame, pattern: str = "ted") -> DataFrame:
    return df.select("video_id", "tags", tag_match("tags", pattern).alias("matched"))


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, NULL when den is 0 or NULL (never inf or NaN)."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.when(d != 0, n.cast("double") / d.cast("double"))


def engagement_ratios(snapshots: DataFrame) -> DataFrame:
    return snapshots.select(
        "video_id", ratio("total_likes", "total_views").alias("likes_to_views"),
        ratio("total_comments", "total_views").alias("comments_to_views"))


def title_length(col: str | Column) -> Column:
    """Length in Unicode code points (Spark's ``length`` counts code points)."""
    return F.length(F.col(col) if isinstance(col, str) else col)


def label_encode(df: DataFrame) -> DataFrame:
    """Codes for category ids (numeric order) and whole tag strings (code-point order)."""
    cats = dense_codes(df.select(F.col("category_id").alias("v")), "v")
    cats = cats.select(F.lit("category_id").alias("field"), F.col("v").cast("string").alias("value"), "code")
    tags = df.select(F.col("tags").alias("v")).where(~F.col("v").isin("", "NA"))
    tags = dense_codes(tags, "v").select(F.lit("tags").alias("field"), F.col("v").alias("value"), "code")
    return cats.unionByName(tags)


def popularity_features(facts: DataFrame, videos: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Facts joined to their video with the four popularity features.

    Facts without a video are dropped.  A fact with 0 views (or a missing
    publication date) gets a NULL feature and is left unscored downstream.
    """
    vids = videos.select("video_id", "title", "published_date")
    joined = facts.join(vids, "video_id", "inner")
    return joined.select(
        *facts.columns,
        ratio("total_likes", "total_views").alias("likes_to_views"),
        title_length("title").cast("double").alias("title_length"),
        days_since("published_date", as_of).cast("double").alias("days_since_published"),
        F.year("published_date").cast("double").alias("published_year"),
    )


def complete(df: DataFrame, features: list[str]) -> DataFrame:
    cond = F.lit(True)
    for f in features:
        cond = cond & F.col(f).isNotNull() & ~F.isnan(F.col(f).cast("double"))
    return df.where(cond)


def fit_scaler(df: DataFrame, features: list[str]) -> list[tuple[str, float, float]]:
    """Mean and population deviation of each feature (one aggregate pass).

    Rounding can leave a constant column a tiny deviation; equal extremes make it 0.
    """
    aggs = []
    for f in features:
        constant = F.min(f) == F.max(f)
        aggs += [F.avg(f).alias(f"m_{f}"), F.when(constant, 0.0).otherwise(F.stddev_pop(f)).alias(f"s_{f}")]
    row = df.agg(*aggs).first()
    return [(f, row[f"m_{f}"], row[f"s_{f}"]) for f in features]


def scale_expr(feature: str, mean: float | None, sd: float | None) -> Column:
    """(x - mean) / sd, with 0 for a constant column."""
    if mean is None:
        return F.lit(None).cast("double")
    if not sd:
        return F.when(F.col(feature).isNotNull(), F.lit(0.0))
    return (F.col(feature).cast("double") - F.lit(mean)) / F.lit(sd)


def apply_scaler(df: DataFrame, scaler: list[tuple[str, float, float]], keep: list[str]) -> DataFrame:
    return df.select(*keep, *[scale_expr(f, m, s).alias(f) for f, m, s in scaler])


def standardize(df: DataFrame, features: list[str], keep: list[str]) -> DataFrame:
    """Z-scores with population deviation over the rows whose features are all present."""
    rows = complete(df, features)
    return apply_scaler(rows, fit_scaler(rows, features), keep)


def clean_dataset(raw: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, pattern: str = "ted") -> DataFrame:
    """Raw metadata export to the fourteen-column feature table.

    Order matters and follows the original analysis: tag filter, drop rows
    with any missing cell, drop full-row repeats, derive features, then
    encode category and tags over the remaining rows.
    """
    talks = raw.where(tag_match("tags", pattern))
    kept = drop_missing(talks).dropDuplicates()
    published = parse_published("published_at")
    derived = kept.select(
        "title", title_length("title").alias("title_length"), "views",
        ratio("likes", "views").alias("likes_to_views"), "likes", "comment_count",
        ratio("comment_count", "views").alias("comment_to_views"),
        clock_seconds("duration").alias("duration_seconds"),
        days_since(published, as_of).alias("days_since_published"),
        F.year(published).alias("published_Year"), F.month(published).alias("published_Month"),
        F.dayofmonth(published).alias("published_Day"),
        "category_id", "tags",
    )
    # Written once: both encodings and the result read it.
    checkpoint_root(raw.sparkSession)
    derived = derived.checkpoint()
    cat_codes = dense_codes(derived.select("category_id"), "category_id", code_col="gecodeerde_categorie")
    tag_codes = dense_codes(derived.select("tags"), "tags", code_col="gecodeerde_tags")
    out = derived.join(cat_codes, "category_id", "left").join(tag_codes, "tags", "left")
    return out.select(
        "title", "title_length", "views", "likes_to_views", "likes", "comment_count", "comment_to_views",
        "duration_seconds", "days_since_published", "published_Year", "published_Month", "published_Day",
        "gecodeerde_categorie", "gecodeerde_tags")
