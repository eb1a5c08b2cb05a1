"""Loading and mutating the star schema: runs, videos, facts, retention, labels.

All operators are set-based: a run's incoming rows are validated, joined and
appended in one plan instead of per-video round trips.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidstack.functions.dates import CALENDAR_END, CALENDAR_START, DEFAULT_AS_OF, as_of_utc, date_id
from vidstack.operators.snapshots import FACT_COLUMNS, latest_per_key

MAX_TITLE = 255
MAX_DURATION = 20
RETENTION_DAYS = 8
# Why a landed response can't be used, in the order of the checks.
RESPONSE_REASONS = ("bad_id", "http_status", "bad_json", "no_items")


def register_deploy(deploys: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every run plus a new one with the next serial id, deployed at ``as_of``."""
    nxt = deploys.agg((F.coalesce(F.max("deploy_id"), F.lit(0)) + 1).cast("int").alias("deploy_id"))
    new = nxt.select("deploy_id", as_of_utc(as_of).alias("deployed_at"))
    return deploys.select("deploy_id", "deployed_at").unionByName(new)


def incoming_videos(flat: DataFrame) -> DataFrame:
    """Per video, its metadata row from the highest run that fetched it."""
    return latest_per_key(flat, ["video_id"], ["deploy_id", "fetched_at"])


def _video_reject_reason(published: Column, title: Column, duration: Column) -> Column:
    return F.filter(F.array(
        F.when(published.isNull(), F.lit("no_publish_date")),
        F.when(F.length(title) > MAX_TITLE, F.lit("title_too_long")),
        F.when(F.length(duration) > MAX_DURATION, F.lit("duration_too_long")),
    ), lambda r: r.isNotNull())


def checked_incoming(flat: DataFrame) -> DataFrame:
    """Incoming video rows with the list of constraints each one breaks."""
    inc = incoming_videos(flat)
    return inc.withColumn("_reasons", _video_reject_reason(F.col("published_at"), F.col("title"), F.col("duration")))


def accepted_videos(flat: DataFrame) -> DataFrame:
    """Incoming video rows that break no constraint."""
    return checked_incoming(flat).where(F.size("_reasons") == 0)


def upsert_videos(videos: DataFrame, flat: DataFrame, transcripts: DataFrame | None,
                  keep_unchanged_rating: bool = False) -> DataFrame:
    """Type-1 upsert of the video dimension.

    An accepted incoming row replaces every attribute of the stored one:
    tags become the stored text form, the transcript is the assembled one or
    NULL, and the sentiment rating is cleared for re-scoring.  Rejected rows
    leave the stored row untouched.  With ``keep_unchanged_rating`` a stored
    rating survives when the incoming transcript equals the stored one.
    Stored and incoming rows meet in one full outer join on video_id, so each
    side is computed and shuffled once.  Without ``transcripts`` incoming rows
    have none, for callers that only need the other attributes.

    The transcripts join last and stream past the other attributes, which are
    hashed: sorting and buffering them would hold several more copies of a long
    one in a single task.
    """
    new_rows = accepted_videos(flat).select(
        "video_id", F.col("title").alias("n_title"), F.col("published_at").alias("n_published_date"),
        F.array_join("tags", ", ").alias("n_tags"), F.col("duration").alias("n_duration"), F.lit(True).alias("_incoming"))
    merged = videos.join(new_rows, "video_id", "full_outer")
    incoming = F.coalesce(F.col("_incoming"), F.lit(False))
    if not keep_unchanged_rating:
        merged = merged.withColumn("transcript", F.when(~incoming, F.col("transcript")))
    told = (merged.withColumn("n_transcript", F.lit(None).cast("string")) if transcripts is None
            else merged.hint("shuffle_hash").join(
                transcripts.select("video_id", F.col("transcript").alias("n_transcript")), "video_id", "left"))

    def pick(name: str, new_value: Column) -> Column:
        return F.when(incoming, new_value).otherwise(F.col(name)).alias(name)
    return told.select(
        "video_id", pick("title", F.col("n_title")), pick("published_date", F.col("n_published_date")),
        pick("tags", F.col("n_tags")), pick("duration", F.col("n_duration")),
        pick("sentiment_rating", F.when(F.col("transcript").eqNullSafe(F.col("n_transcript")),
                                        F.col("sentiment_rating")) if keep_unchanged_rating
             else F.lit(None).cast("string")),
        pick("transcript", F.col("n_transcript")))


def trace_videos(ids: DataFrame, run: int, responses: DataFrame, stored: DataFrame, incoming: DataFrame,
                 checked: DataFrame) -> DataFrame:
    """What became of each id of ``ids`` in a run: loaded, or the first step it was lost at.

    ``responses`` are the run's parsed responses with the ``reason`` why one is
    unusable, ``stored`` its facts so far, ``incoming`` the result of
    :func:`checked_incoming` and ``checked`` that of :func:`checked_facts`.
    """
    order = F.array_position(F.array(*map(F.lit, RESPONSE_REASONS)), F.col("reason"))
    fetched = responses.groupBy("video_id").agg(
        F.bool_or(F.col("reason").isNull()).alias("usable"),
        F.max(F.when(F.col("reason").isNotNull(), F.struct("fetched_at", (-order).alias("order"), "reason")))["reason"].alias("failed"))
    facts = stored.select("video_id", F.lit(True).alias("stored")).distinct()
    videos = incoming.select("video_id", F.get("_reasons", F.lit(0)).alias("video_reason"))
    landed = checked.where(F.col("deploy_id") == run).select(
        "video_id", F.lit(True).alias("landed"), F.get("_reasons", F.lit(0)).alias("fact_reason"))
    joined = ids
    for part in (fetched, facts, videos, landed):
        joined = joined.join(part, "video_id", "left")
    outcome = (F.when(F.col("stored") | (F.col("landed") & F.col("fact_reason").isNull()), "loaded")
               .when(F.col("usable").isNull(), "not_fetched").when(~F.col("usable"), F.col("failed"))
               .when(F.col("fact_reason") == "no_video", F.col("video_reason")).otherwise(F.col("fact_reason")))
    return joined.select("video_id", F.lit(run).cast("int").alias("deploy_id"), outcome.alias("outcome"))


def video_rejects(flat: DataFrame) -> DataFrame:
    rejected = checked_incoming(flat).where(F.size("_reasons") > 0)
    return rejected.select(F.lit("video").alias("target"), "video_id", "deploy_id",
                           F.explode("_reasons").alias("reason"))


def _fact_candidates(facts: DataFrame, flat: DataFrame) -> DataFrame:
    """Landed (video, run) pairs that the fact table does not hold yet."""
    return flat.join(facts.select("video_id", "deploy_id").distinct(), ["video_id", "deploy_id"], "left_anti")


def checked_facts(facts: DataFrame, videos: DataFrame, flat: DataFrame, categories: DataFrame,
                  start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """Landed (video, run) pairs that ``facts`` lacks, with the constraints each one breaks.

    ``videos`` is the dimension after the upsert; of ``facts`` only the landed
    runs matter.
    """
    candidates = _fact_candidates(facts, flat)
    vids = videos.select("video_id", F.col("published_date").alias("_published"), F.lit(True).alias("_known"))
    cats = categories.select("category_id", F.lit(True).alias("_cat_known")).distinct()
    joined = candidates.join(vids, "video_id", "left").join(cats, "category_id", "left")
    day_key = date_id("_published", start, end)
    reasons = F.filter(F.array(
        F.when(F.col("_known").isNull(), F.lit("no_video")),
        F.when(F.col("_known").isNotNull() & day_key.isNull(), F.lit("date_out_of_range")),
        F.when(F.col("category_id").isNotNull() & F.col("_cat_known").isNull(), F.lit("unknown_category")),
    ), lambda r: r.isNotNull())
    return joined.withColumn("_reasons", reasons).withColumn("_date_id", day_key)


def new_facts(checked: DataFrame, base: int) -> DataFrame:
    """One new fact per row of :func:`checked_facts` that passes the constraints.

    Counters default to 0, the label to NULL and the previous-week columns to
    0.  Ids are assigned by :func:`assign_ids` above ``base``.
    """
    ok = checked.where(F.size("_reasons") == 0)
    rows = ok.select(
        F.col("_date_id").alias("date_id"), "video_id", "category_id", "deploy_id",
        F.coalesce("views", F.lit(0)).cast("bigint").alias("total_views"),
        F.coalesce("likes", F.lit(0)).cast("bigint").alias("total_likes"),
        F.coalesce("comments", F.lit(0)).cast("bigint").alias("total_comments"),
        F.lit(None).cast("string").alias("popularity_score"),
        F.lit(0).cast("bigint").alias("previous_week_views"),
        F.lit(0).cast("bigint").alias("previous_week_likes"))
    return assign_ids(rows, base).select(*FACT_COLUMNS)


def highest_id(facts: DataFrame) -> int:
    return facts.agg(F.coalesce(F.max("video_statistics_id"), F.lit(0))).first()[0]


def fact_rejects(checked: DataFrame) -> DataFrame:
    return checked.where(F.size("_reasons") > 0).select(
        F.lit("fact").alias("target"), "video_id", "deploy_id", F.explode("_reasons").alias("reason"))


def constraint_rejects(flat: DataFrame, checked: DataFrame) -> DataFrame:
    """Every refused incoming video or fact row with each constraint it breaks."""
    return video_rejects(flat).unionByName(fact_rejects(checked))


def assign_ids(rows: DataFrame, base: int, buckets: int = 1024) -> DataFrame:
    """Dense, unique, repeatable ids ``base + 1 ...`` for new fact rows.

    Rows are spread over (run, hash bucket of video) groups; group sizes form
    a small table whose running sums give each group's offset, and a row's
    number inside its group completes the id.  No single task sees a whole run.
    """
    keyed = rows.withColumn("_bucket", F.pmod(F.xxhash64("video_id"), F.lit(buckets)).cast("int"))
    sizes = keyed.groupBy("deploy_id", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("deploy_id", "_bucket").rowsBetween(Window.unboundedPreceding, -1)
    # One row per (new run, bucket): at most buckets x runs landing together.
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    inside = Window.partitionBy("deploy_id", "_bucket").orderBy("video_id")
    numbered = keyed.withColumn("_rn", F.row_number().over(inside))
    return (numbered.join(F.broadcast(offsets), ["deploy_id", "_bucket"], "inner")
            .withColumn("video_statistics_id", (F.lit(base) + F.col("_off") + F.col("_rn")).cast("bigint"))
            .drop("_bucket", "_off", "_rn"))


def expire_snapshots(facts: DataFrame, deploys: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                     days: int = RETENTION_DAYS) -> DataFrame:
    """Facts without those of runs deployed strictly before ``as_of - days``.

    Facts of runs missing from the run table are kept.  The expired runs are
    few; with the fact table partitioned by run this is a partition drop.
    """
    cutoff = as_of_utc(as_of) - F.expr(f"INTERVAL {int(days)} DAYS")
    expired = deploys.where(F.col("deployed_at") < cutoff).select("deploy_id")
    return facts.join(expired, "deploy_id", "left_anti").select(*facts.columns)


def write_back_popularity(facts: DataFrame, labels: DataFrame) -> DataFrame:
    """Every fact, with its video's newest label (highest run, then id) when it has one.

    ``labels`` has the video, run and id of each labelled fact.
    """
    per_video = (labels.where(F.col("popularity_score").isNotNull()).groupBy("video_id")
                 .agg(F.max(F.struct("deploy_id", "video_statistics_id", "popularity_score")).alias("_b"))
                 .select("video_id", F.col("_b.popularity_score").alias("_label")))
    joined = facts.join(per_video, "video_id", "left")
    return joined.withColumn("popularity_score", F.coalesce("_label", "popularity_score")).select(*facts.columns)


def write_back_sentiment(videos: DataFrame, labels: DataFrame) -> DataFrame:
    """Every video; a new non-NULL label fills the rating, stored ratings stay.

    The labels are hashed, so that videos with long transcripts need no sort.
    """
    new = labels.where(F.col("sentiment_rating").isNotNull()).select(
        "video_id", F.col("sentiment_rating").alias("_new"))
    joined = videos.join(new.hint("shuffle_hash"), "video_id", "left")
    rating = F.coalesce(F.col("sentiment_rating"), F.col("_new"))
    return joined.withColumn("sentiment_rating", rating).select(*videos.columns)
