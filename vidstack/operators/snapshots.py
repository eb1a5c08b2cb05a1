"""Snapshot-series operators over the statistics fact: latest, previous week, growth."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidstack.functions.dates import DEFAULT_AS_OF, as_of_utc

FACT_COLUMNS = [
    "video_statistics_id", "date_id", "video_id", "category_id", "deploy_id", "total_views",
    "total_likes", "total_comments", "popularity_score", "previous_week_views", "previous_week_likes",
]


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The row with the greatest ``order`` tuple per key, all columns kept.

    Written as ``max(struct(order..., rest...))`` so Spark aggregates partially
    on the map side: only one candidate per key and partition is shuffled, and a
    key with very many rows never lands whole in one task.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    best = df.groupBy(*keys).agg(packed)
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order + rest]).select(*df.columns)


def latest_snapshot(facts: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Newest fact per video: highest deploy_id, then highest video_statistics_id.

    ``columns`` names the fact columns the caller needs (all by default).
    Fields packed into the aggregate cannot be pruned by the optimizer, so
    naming them here keeps the Parquet scan to those columns.
    """
    keys = ["video_id", "deploy_id", "video_statistics_id"]
    wanted = facts.columns if columns is None else keys + [c for c in columns if c not in keys]
    return latest_per_key(facts.select(*wanted), ["video_id"], ["deploy_id", "video_statistics_id"])


def latest_deploy(deploys: DataFrame) -> DataFrame:
    """One row: the highest deploy_id and its deployed_at (NULLs when empty)."""
    best = deploys.agg(F.max(F.struct("deploy_id", "deployed_at")).alias("b"))
    return best.select(F.col("b.deploy_id").alias("deploy_id"), F.col("b.deployed_at").alias("deployed_at"))


def with_run_time(facts: DataFrame, deploys: DataFrame) -> DataFrame:
    """Attach each fact's run time; facts of unknown runs are dropped.

    ``deploys`` has one row per run, so Catalyst broadcasts it when its size
    is under the broadcast threshold and shuffles otherwise.
    """
    return facts.join(deploys.select("deploy_id", "deployed_at"), "deploy_id", "inner")


def target_run(facts: DataFrame, deploys: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> int | None:
    """The highest run present in the facts deployed in (as_of - 7 days, as_of].

    Runs are few, so this scalar is computed from the distinct run ids (a
    map-side-combined aggregate) and returned to the caller; filters on it
    then prune the fact table by run.
    """
    upper = as_of_utc(as_of)
    runs = facts.select("deploy_id").distinct()
    window = deploys.where((F.col("deployed_at") > upper - F.expr("INTERVAL 7 DAYS"))
                           & (F.col("deployed_at") <= upper))
    row = runs.join(window, "deploy_id", "inner").agg(F.max("deploy_id").alias("d")).first()
    return None if row is None else row["d"]


def _eligible(facts: DataFrame, deploys: DataFrame, as_of: dt.datetime) -> DataFrame:
    cutoff = as_of_utc(as_of) - F.expr("INTERVAL 6 DAYS")
    eligible = deploys.where(F.col("deployed_at") <= cutoff).select("deploy_id", "deployed_at")
    return facts.join(eligible, "deploy_id", "inner")


def _target_facts(facts: DataFrame, run: int | None) -> DataFrame:
    if run is None:
        return facts.limit(0)
    return facts.where(F.col("deploy_id") == F.lit(run))


def previous_week_asof(facts: DataFrame, deploys: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                       keep: tuple[str, ...] = ()) -> DataFrame:
    """Previous-week counters of each target-run fact from the video's newest
    snapshot at least six days old (0 and 0 when it has none).  ``keep`` names
    columns of the target-run facts to return as well."""
    run = target_run(facts, deploys, as_of)
    old = _eligible(facts, deploys, as_of)
    newest_old = (old.groupBy("video_id")
                  .agg(F.max(F.struct("deployed_at", "video_statistics_id", "total_views", "total_likes")).alias("o"))
                  .select("video_id", F.col("o.total_views").alias("pv"), F.col("o.total_likes").alias("pl")))
    target = _target_facts(facts, run).select("video_statistics_id", "video_id", "deploy_id", *keep)
    return (target.join(newest_old, "video_id", "left")
            .select("video_statistics_id", "video_id", "deploy_id", *keep,
                    F.coalesce("pv", F.lit(0)).cast("bigint").alias("previous_week_views"),
                    F.coalesce("pl", F.lit(0)).cast("bigint").alias("previous_week_likes")))


def previous_week_lag(facts: DataFrame, deploys: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Previous-week counters as a lag over the runs at least six days old.

    Per video the eligible facts (one per run) are ordered by run time; the
    newest one's lag, i.e. the second-newest eligible run's counters (0 when
    there is none), is written to the target run.  Videos without an eligible
    fact keep their stored values.  The window keeps two rows per video, which
    Spark computes with a per-partition group limit before the shuffle.
    """
    run = target_run(facts, deploys, as_of)
    old = _eligible(facts, deploys, as_of)
    per_run = (old.groupBy("video_id", "deploy_id")
               .agg(F.max(F.struct("video_statistics_id", "total_views", "total_likes", "deployed_at")).alias("f"))
               .select("video_id", "deploy_id", "f.deployed_at", "f.total_views", "f.total_likes"))
    order = Window.partitionBy("video_id").orderBy(F.desc("deployed_at"), F.desc("deploy_id"))
    ranked = per_run.withColumn("rn", F.row_number().over(order)).where(F.col("rn") <= 2)
    lagged = (ranked.groupBy("video_id")
              .agg(F.max(F.when(F.col("rn") == 2, F.col("total_views"))).alias("pv"),
                   F.max(F.when(F.col("rn") == 2, F.col("total_likes"))).alias("pl"))
              .withColumn("has_old", F.lit(True)))
    target = _target_facts(facts, run).select(
        "video_statistics_id", "video_id", "deploy_id", "previous_week_views", "previous_week_likes")
    joined = target.join(lagged, "video_id", "left")
    return joined.select(
        "video_statistics_id", "video_id", "deploy_id",
        F.when(F.col("has_old"), F.coalesce("pv", F.lit(0))).otherwise(F.col("previous_week_views"))
        .cast("bigint").alias("previous_week_views"),
        F.when(F.col("has_old"), F.coalesce("pl", F.lit(0))).otherwise(F.col("previous_week_likes"))
        .cast("bigint").alias("previous_week_likes"))


def apply_previous_week(facts: DataFrame, updates: DataFrame) -> DataFrame:
    """Write previous-week values back into the fact table (by fact id)."""
    upd = updates.select("video_statistics_id",
                         F.col("previous_week_views").alias("_pv"), F.col("previous_week_likes").alias("_pl"))
    joined = facts.join(upd, "video_statistics_id", "left")
    out = (joined.withColumn("previous_week_views", F.coalesce("_pv", "previous_week_views"))
           .withColumn("previous_week_likes", F.coalesce("_pl", "previous_week_likes")))
    return out.select(*facts.columns)


WEEK_OLD = dt.timedelta(days=6)


def repair_history(facts: DataFrame, deploys: DataFrame) -> DataFrame:
    """One fact per video and run, each with the counters of an earlier fact as its previous-week values.

    Of repeated facts the one with the highest id stays.  The earlier fact is the
    video's newest one whose run started at least six days before; without one
    the values are 0.  Facts of unknown runs keep what they have and are nobody's
    earlier fact.  A video has one fact for each run, so its window stays small.
    """
    single = latest_per_key(facts, ["video_id", "deploy_id"], ["video_statistics_id"])
    started = single.join(deploys.select("deploy_id", F.unix_micros("deployed_at").alias("_at")), "deploy_id", "left")
    before = (Window.partitionBy("video_id").orderBy("_at")
              .rangeBetween(Window.unboundedPreceding, -(WEEK_OLD // dt.timedelta(microseconds=1))))
    earlier = F.max(F.when(F.col("_at").isNotNull(), F.struct("_at", "deploy_id", "total_views", "total_likes"))).over(before)
    known = F.col("_at").isNotNull()
    return started.withColumn("_earlier", earlier).withColumns({
        f"previous_week_{name}": F.when(known, F.coalesce(F.col(f"_earlier.total_{name}"), F.lit(0)))
        .otherwise(F.col(f"previous_week_{name}")) for name in ("views", "likes")}).select(*facts.columns)


def weekly_growth(facts: DataFrame, deploys: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Views and likes gained by each target-run video since its week-old snapshot."""
    current = previous_week_asof(facts, deploys, as_of, keep=("total_views", "total_likes"))
    per_video = (current.groupBy("video_id")
                 .agg(F.max(F.struct("video_statistics_id", "total_views", "total_likes",
                                     "previous_week_views", "previous_week_likes")).alias("f")))
    views_gain = F.col("f.total_views") - F.col("f.previous_week_views")
    return per_video.select(
        "video_id",
        views_gain.alias("views_gain"),
        (F.col("f.total_likes") - F.col("f.previous_week_likes")).alias("likes_gain"),
        F.try_divide(views_gain.cast("double"),
                     F.when(F.col("f.previous_week_views") != 0, F.col("f.previous_week_views"))
                     .cast("double")).alias("growth_rate"),
    )
