"""Warehouse jobs: create and seed, register a run, upsert videos, append
facts, previous-week values, retention and the whole scheduled refresh.

Each job reads the landing tables (and, for tables the warehouse does not
hold yet, the current state) from ``root`` and writes into a versioned
warehouse at ``warehouse_root`` (a new folder under the checkpoint root when
not given).
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidstack.functions.dates import DEFAULT_AS_OF, as_of_utc
from vidstack.operators import snapshots
from vidstack.operators import warehouse as ops
from vidstack.operators.clustering import score_popularity as score_popularity_op
from vidstack.operators.naive_bayes import score_sentiment as score_sentiment_op
from vidstack.plans.landing import (
    ASSEMBLE_TRANSCRIPTS_SQL, DISCOVER_VIDEO_IDS_SQL, FLATTEN_RESPONSES_SQL, QUARANTINE_RESPONSES_SQL,
)
from vidstack.plans.sentiment import train
from vidstack.session import scratch_path
from vidstack.sources import landing, models
from vidstack.sources.tables import CATEGORIES, DEPLOYS, REJECTS, VIDEO_STATS, VIDEOS, Tables
from vidstack.sources.warehouse import Warehouse, list_dirs, side_table

log = logging.getLogger(__name__)

FACTS, VIDEO_DIM, DEPLOY_DIM, CATEGORY_DIM = "video_stats", "videos", "deploys", "categories"
_SCHEMAS = {FACTS: VIDEO_STATS, VIDEO_DIM: VIDEOS, DEPLOY_DIM: DEPLOYS, CATEGORY_DIM: CATEGORIES}
_PARTITIONS = {FACTS: ["deploy_id"]}


def open_warehouse(spark: SparkSession, warehouse_root: str | None) -> Warehouse:
    return Warehouse(spark, warehouse_root or scratch_path(spark, "warehouse"))


def create_tables(wh: Warehouse) -> None:
    """Create every table with its fixed schema when it does not exist yet."""
    for name, schema in _SCHEMAS.items():
        if not wh.exists(name):
            wh.write_version(name, wh.spark.createDataFrame([], schema), _PARTITIONS.get(name))


def seed_categories(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """Create the star-schema tables if absent; seed categories only when empty."""
    wh = open_warehouse(spark, warehouse_root)
    create_tables(wh)
    current = wh.read(CATEGORY_DIM, CATEGORIES)
    if current.limit(1).count() == 0:
        current = wh.write_version(CATEGORY_DIM, Tables(spark, root).categories)
    return current


def _state(wh: Warehouse, root_tables: Tables, name: str) -> DataFrame:
    """The warehouse's table, or the given folder's table if the warehouse has none."""
    if wh.exists(name):
        return wh.read(name, _SCHEMAS[name])
    return getattr(root_tables, name)


def _adopt(wh: Warehouse, root_tables: Tables, name: str) -> DataFrame:
    """Make sure the warehouse holds ``name``, copying the given state once."""
    if not wh.exists(name):
        wh.write_version(name, getattr(root_tables, name), _PARTITIONS.get(name))
    return wh.read(name, _SCHEMAS[name])


def register_deploy(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                    warehouse_root: str | None = None) -> DataFrame:
    """Append a run row with the next id to the deploy table."""
    wh = open_warehouse(spark, warehouse_root)
    deploys = _adopt(wh, Tables(spark, root), DEPLOY_DIM)
    new_row = ops.register_deploy(deploys, as_of).join(deploys.select("deploy_id"), "deploy_id", "left_anti")
    return wh.append(DEPLOY_DIM, new_row)


def _landed_rows(spark: SparkSession, wh: Warehouse, t: Tables) -> DataFrame:
    """Flattened responses, written once so later steps do not parse JSON again."""
    return side_table(spark, "flat", landing.flatten_responses(t.api_responses),
                      f"{wh.root}/_landed/flat-{uuid.uuid4().hex[:12]}")


def _upsert(wh: Warehouse, t: Tables, flat: DataFrame) -> DataFrame:
    videos = _adopt(wh, t, VIDEO_DIM)
    # The upsert looks up the accepted videos; to filter segments by them first would gather a long video in one task.
    transcripts = landing.assemble_transcripts(t.transcript_segments)
    return wh.write_version(VIDEO_DIM, ops.upsert_videos(videos, flat, transcripts))


def upsert_videos(spark: SparkSession, root: str, warehouse_root: str | None = None,
                  rejects_to: str | None = None) -> DataFrame:
    """Apply the landed runs to the video dimension as a new version."""
    wh = open_warehouse(spark, warehouse_root)
    t = Tables(spark, root)
    flat = _landed_rows(spark, wh, t)
    side_table(spark, "rejects", ops.video_rejects(flat), rejects_to)
    return _upsert(wh, t, flat)


def _landed_runs(facts: DataFrame, flat: DataFrame) -> DataFrame:
    """The facts of the runs that landed; runs are few, so the scan is pruned by their list."""
    return facts.where(F.col("deploy_id").isin([row[0] for row in flat.select("deploy_id").distinct().collect()]))


def _append_facts(wh: Warehouse, t: Tables, flat: DataFrame, videos_after: DataFrame,
                  rejects_to: str | None) -> DataFrame:
    facts = _adopt(wh, t, FACTS)
    checked = ops.checked_facts(_landed_runs(facts, flat), videos_after, flat, _state(wh, t, CATEGORY_DIM))
    checked = side_table(wh.spark, "checked", checked)
    side_table(wh.spark, "rejects", ops.constraint_rejects(flat, checked), rejects_to)
    return wh.append(FACTS, ops.new_facts(checked, ops.highest_id(facts)), _PARTITIONS[FACTS])


def load_snapshot_facts(spark: SparkSession, root: str, warehouse_root: str | None = None,
                        rejects_to: str | None = None) -> DataFrame:
    """Append one fact per landed (video, run) the table lacks; re-running adds nothing."""
    wh = open_warehouse(spark, warehouse_root)
    t = Tables(spark, root)
    flat = _landed_rows(spark, wh, t)
    videos_after = _upsert(wh, t, flat)
    return _append_facts(wh, t, flat, videos_after, rejects_to)


def constraint_rejects(spark: SparkSession, root: str, rejects_to: str | None = None) -> DataFrame:
    """Refused incoming video and fact rows with their reasons, written aside."""
    t = Tables(spark, root)
    flat = side_table(spark, "flat", landing.flatten_responses(t.api_responses))
    videos_after = ops.upsert_videos(t.videos, flat, None)
    checked = ops.checked_facts(_landed_runs(t.video_stats, flat), videos_after, flat, t.categories)
    rejects = ops.constraint_rejects(flat, checked)
    return side_table(spark, "rejects", rejects.select(*REJECTS.names), rejects_to)


def trace_listed_videos(spark: SparkSession, root: str) -> DataFrame:
    """Every listed video in the newest landed run: loaded, or lost at which step and why."""
    t = Tables(spark, root)
    run = t.api_responses.agg(F.max("deploy_id")).first()[0]
    flat = side_table(spark, "flat", landing.flatten_responses(t.api_responses))
    videos_after = ops.upsert_videos(t.videos, flat, None)
    checked = ops.checked_facts(_landed_runs(t.video_stats, flat), videos_after, flat, t.categories)
    of_run = F.col("deploy_id") == run
    return ops.trace_videos(landing.discover_video_ids(t.id_listing), run, landing.parse_responses(t.api_responses.where(of_run)),
                            t.video_stats.where(of_run), ops.checked_incoming(flat), checked)


def repair_snapshot_history(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """Rewrite the facts without double inserts and with previous-week values for every run."""
    wh = open_warehouse(spark, warehouse_root)
    t = Tables(spark, root)
    repaired = snapshots.repair_history(_state(wh, t, FACTS), _state(wh, t, DEPLOY_DIM))
    return wh.write_version(FACTS, repaired, _PARTITIONS[FACTS])


def expire_snapshots(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                     warehouse_root: str | None = None) -> DataFrame:
    """Rewrite the fact table without the runs older than the retention window."""
    wh = open_warehouse(spark, warehouse_root)
    t = Tables(spark, root)
    facts = _state(wh, t, FACTS)
    kept = ops.expire_snapshots(facts, _state(wh, t, DEPLOY_DIM), as_of)
    return wh.write_version(FACTS, kept, _PARTITIONS[FACTS])


def _previous_week(spark: SparkSession, root: str, as_of: dt.datetime, warehouse_root: str | None,
                   method) -> DataFrame:
    wh = open_warehouse(spark, warehouse_root)
    t = Tables(spark, root)
    facts = _state(wh, t, FACTS)
    updates = method(facts, _state(wh, t, DEPLOY_DIM), as_of)
    updates = side_table(spark, "previous-week", updates)
    if wh.exists(FACTS):
        # The updates are all of one run, whose partition alone is written.
        runs = [row[0] for row in updates.select("deploy_id").distinct().collect()]
        changed = snapshots.apply_previous_week(facts.where(F.col("deploy_id").isin(runs)), updates)
        if runs:
            wh.replace_partitions(FACTS, changed, "deploy_id")
    else:
        wh.write_version(FACTS, snapshots.apply_previous_week(facts, updates), _PARTITIONS[FACTS])
    return updates


def previous_week_asof(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                       warehouse_root: str | None = None) -> DataFrame:
    """Previous-week counters from each video's newest snapshot at least six days old."""
    return _previous_week(spark, root, as_of, warehouse_root, snapshots.previous_week_asof)


def previous_week_lag(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                      warehouse_root: str | None = None) -> DataFrame:
    """Previous-week counters as the lag over runs at least six days old."""
    return _previous_week(spark, root, as_of, warehouse_root, snapshots.previous_week_lag)


def refresh_warehouse(spark: SparkSession, root: str, warehouse_root: str | None = None,
                      as_of: dt.datetime = DEFAULT_AS_OF, sentiment_model: str | None = None) -> DataFrame:
    """The scheduled run, end to end; returns the row count of each table.

    Register the run, discover ids, flatten and quarantine responses, upsert
    videos, append facts, then set previous-week values, expire old runs and
    label popularity in one rewrite of the facts, and label sentiment.  Intermediate results are
    written tables, so a lost executor re-runs a step, not the whole chain.
    A run is known by its ``as_of``: starting it again after a failure resumes
    it under the same id, with side tables of its own.
    """
    wh = open_warehouse(spark, warehouse_root)
    t = Tables(spark, root)
    create_tables(wh)
    for name in (CATEGORY_DIM, DEPLOY_DIM, VIDEO_DIM, FACTS):
        # Only a table as created is filled; one that retention has emptied stays empty.
        if wh.versions(name) == [1] and wh.read(name, _SCHEMAS[name]).isEmpty():
            wh.write_version(name, getattr(t, name), _PARTITIONS.get(name))

    deploys = wh.read(DEPLOY_DIM, DEPLOYS)
    run_id = deploys.where(F.col("deployed_at") == as_of_utc(as_of)).agg(F.max("deploy_id")).first()[0]
    if run_id is None:
        registered = ops.register_deploy(deploys, as_of).join(deploys.select("deploy_id"), "deploy_id", "left_anti")
        run_id = wh.append(DEPLOY_DIM, registered).agg(F.max("deploy_id")).first()[0]
    attempt = len(list_dirs(spark, f"{wh.root}/_runs/run={run_id}")) + 1
    run_dir = f"{wh.root}/_runs/run={run_id}/attempt={attempt}"
    side_table(spark, "fetch-list", landing.discover_video_ids(t.id_listing), f"{run_dir}/fetch_list")
    side_table(spark, "quarantine", landing.quarantine_responses(t.api_responses), f"{run_dir}/quarantine")
    flat = side_table(spark, "flat", landing.flatten_responses(t.api_responses), f"{run_dir}/flat")

    videos_after = _upsert(wh, t, flat)
    _append_facts(wh, t, flat, videos_after, f"{run_dir}/rejects")

    facts = wh.read(FACTS, VIDEO_STATS)
    deploys = wh.read(DEPLOY_DIM, DEPLOYS)
    updates = side_table(spark, "previous-week", snapshots.previous_week_asof(facts, deploys, as_of),
                         f"{run_dir}/previous_week")
    videos = wh.read(VIDEO_DIM, VIDEOS)
    kept = ops.expire_snapshots(facts, deploys, as_of)
    labelled, _ = score_popularity_op(kept, videos, as_of)
    labels = side_table(spark, "labels", labelled.select(
        "video_statistics_id", "video_id", "deploy_id", F.col("popularity_label").alias("popularity_score")), f"{run_dir}/labels")
    # All three changes come from the same facts and are stored in one rewrite.
    wh.write_version(FACTS, ops.write_back_popularity(snapshots.apply_previous_week(kept, updates), labels), _PARTITIONS[FACTS])

    if sentiment_model is None:
        sentiment_model = f"{run_dir}/sentiment_model"
        train(spark, root, sentiment_model)
    params = models.load_sentiment_model(spark, sentiment_model)[1]
    # Written first, so that a long transcript isn't scored and moved at the same time.
    ratings = side_table(spark, "ratings", score_sentiment_op(videos, params), f"{run_dir}/ratings")
    wh.write_version(VIDEO_DIM, ops.write_back_sentiment(videos, ratings))

    counts = [(name, wh.versions(name)[-1], wh.read(name, _SCHEMAS[name]).count())
              for name in (CATEGORY_DIM, DEPLOY_DIM, VIDEO_DIM, FACTS)]
    log.info("refresh finished: %s", counts)
    return spark.createDataFrame(counts, "table_name string, version int, rows bigint")


# Reference SQL (DuckDB dialect, tables registered as views by name, session
# zone UTC; as_of 2024-01-31 00:00:00 UTC) stating what the jobs above return.

_AS_OF = "TIMESTAMPTZ '2024-01-31 00:00:00+00'"
_FACT_COLUMNS = ("video_statistics_id, date_id, video_id, category_id, deploy_id, total_views, total_likes, "
                 "total_comments, popularity_score, previous_week_views, previous_week_likes")

REGISTER_DEPLOY_SQL = f"""
SELECT deploy_id, deployed_at FROM deploys
UNION ALL
SELECT CAST(coalesce(max(deploy_id), 0) + 1 AS INTEGER), {_AS_OF} FROM deploys
"""

EXPIRE_SNAPSHOTS_SQL = f"""
SELECT {_FACT_COLUMNS} FROM video_stats
WHERE deploy_id NOT IN (SELECT deploy_id FROM deploys WHERE deployed_at < {_AS_OF} - INTERVAL 8 DAY)
"""

_TARGET = f"""
  SELECT max(r.deploy_id) AS target FROM (SELECT DISTINCT deploy_id FROM video_stats) r
  JOIN deploys d ON d.deploy_id = r.deploy_id
  WHERE d.deployed_at > {_AS_OF} - INTERVAL 7 DAY AND d.deployed_at <= {_AS_OF}
"""

_ELIGIBLE = f"""
  SELECT f.*, d.deployed_at FROM video_stats f JOIN deploys d ON d.deploy_id = f.deploy_id
  WHERE d.deployed_at <= {_AS_OF} - INTERVAL 6 DAY
"""

PREVIOUS_WEEK_ASOF_SQL = f"""
WITH newest AS (
  SELECT video_id, total_views, total_likes FROM (
    SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY deployed_at DESC, video_statistics_id DESC) AS rn
    FROM ({_ELIGIBLE})) WHERE rn = 1)
SELECT f.video_statistics_id, f.video_id, f.deploy_id,
       coalesce(n.total_views, 0) AS previous_week_views, coalesce(n.total_likes, 0) AS previous_week_likes
FROM video_stats f LEFT JOIN newest n ON n.video_id = f.video_id
WHERE f.deploy_id = ({_TARGET})
"""

PREVIOUS_WEEK_LAG_SQL = f"""
WITH per_run AS (
  SELECT video_id, deploy_id, deployed_at, arg_max(total_views, video_statistics_id) AS v,
         arg_max(total_likes, video_statistics_id) AS l
  FROM ({_ELIGIBLE}) GROUP BY video_id, deploy_id, deployed_at),
lagged AS (
  SELECT video_id,
         row_number() OVER (PARTITION BY video_id ORDER BY deployed_at DESC, deploy_id DESC) AS rn,
         lag(v) OVER (PARTITION BY video_id ORDER BY deployed_at, deploy_id) AS pv,
         lag(l) OVER (PARTITION BY video_id ORDER BY deployed_at, deploy_id) AS pl
  FROM per_run),
newest AS (SELECT video_id, coalesce(pv, 0) AS pv, coalesce(pl, 0) AS pl FROM lagged WHERE rn = 1)
SELECT f.video_statistics_id, f.video_id, f.deploy_id,
       CASE WHEN n.video_id IS NULL THEN f.previous_week_views ELSE n.pv END AS previous_week_views,
       CASE WHEN n.video_id IS NULL THEN f.previous_week_likes ELSE n.pl END AS previous_week_likes
FROM video_stats f LEFT JOIN newest n ON n.video_id = f.video_id
WHERE f.deploy_id = ({_TARGET})
"""

REPAIR_SNAPSHOT_HISTORY_SQL = """
WITH single AS (
  SELECT f.*, d.deployed_at FROM video_stats f LEFT JOIN deploys d ON d.deploy_id = f.deploy_id
  QUALIFY row_number() OVER (PARTITION BY f.video_id, f.deploy_id ORDER BY f.video_statistics_id DESC) = 1)
SELECT s.video_statistics_id, s.date_id, s.video_id, s.category_id, s.deploy_id, s.total_views, s.total_likes,
       s.total_comments, s.popularity_score,
       CASE WHEN s.deployed_at IS NULL THEN s.previous_week_views ELSE coalesce(e.total_views, 0) END AS previous_week_views,
       CASE WHEN s.deployed_at IS NULL THEN s.previous_week_likes ELSE coalesce(e.total_likes, 0) END AS previous_week_likes
FROM single s LEFT JOIN single e ON e.video_id = s.video_id AND e.deployed_at <= s.deployed_at - INTERVAL 144 HOUR
QUALIFY row_number() OVER (PARTITION BY s.video_statistics_id ORDER BY e.deployed_at DESC NULLS LAST, e.deploy_id DESC) = 1
"""

WEEKLY_GROWTH_SQL = f"""
WITH prev AS ({PREVIOUS_WEEK_ASOF_SQL}),
cur AS (
  SELECT p.video_id, arg_max(f.total_views, f.video_statistics_id) AS v,
         arg_max(f.total_likes, f.video_statistics_id) AS l,
         arg_max(p.previous_week_views, f.video_statistics_id) AS pv,
         arg_max(p.previous_week_likes, f.video_statistics_id) AS pl
  FROM prev p JOIN video_stats f ON f.video_statistics_id = p.video_statistics_id GROUP BY p.video_id)
SELECT video_id, v - pv AS views_gain, l - pl AS likes_gain,
       CASE WHEN pv <> 0 THEN (v - pv) / pv END AS growth_rate
FROM cur
"""

def _incoming_sql(flat: str) -> str:
    return f"""
  SELECT *, list_filter([
      CASE WHEN published_at IS NULL THEN 'no_publish_date' END,
      CASE WHEN length(title) > 255 THEN 'title_too_long' END,
      CASE WHEN length(duration) > 20 THEN 'duration_too_long' END], lambda x: x IS NOT NULL) AS reasons
  FROM (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY deploy_id DESC, fetched_at DESC) AS rn
        FROM ({flat})) WHERE rn = 1"""


def _upsert_sql(flat: str, transcripts: str) -> str:
    return f"""
WITH inc AS ({_incoming_sql(flat)}),
acc AS (SELECT * FROM inc WHERE len(reasons) = 0)
SELECT video_id, title, published_date, tags, duration, sentiment_rating, transcript FROM videos
WHERE video_id NOT IN (SELECT video_id FROM acc)
UNION ALL
SELECT a.video_id, a.title, a.published_at, array_to_string(a.tags, ', '), a.duration, CAST(NULL AS VARCHAR),
       t.transcript
FROM acc a LEFT JOIN ({transcripts}) t ON t.video_id = a.video_id
"""


def _rejects_sql(flat: str, transcripts: str) -> str:
    return f"""
WITH inc AS ({_incoming_sql(flat)}),
after AS ({_upsert_sql(flat, transcripts)}),
cand AS (
  SELECT fl.* FROM ({flat}) fl
  WHERE NOT EXISTS (SELECT 1 FROM video_stats s WHERE s.video_id = fl.video_id AND s.deploy_id = fl.deploy_id)),
fact_checks AS (
  SELECT c.video_id, c.deploy_id, list_filter([
      CASE WHEN a.video_id IS NULL THEN 'no_video' END,
      CASE WHEN a.video_id IS NOT NULL AND (a.published_date IS NULL
                OR CAST(a.published_date AS DATE) NOT BETWEEN DATE '2010-01-01' AND DATE '2025-12-31')
           THEN 'date_out_of_range' END,
      CASE WHEN c.category_id IS NOT NULL AND c.category_id NOT IN (SELECT category_id FROM categories)
           THEN 'unknown_category' END], lambda x: x IS NOT NULL) AS reasons
  FROM cand c LEFT JOIN after a ON a.video_id = c.video_id)
SELECT 'video' AS target, video_id, deploy_id, unnest(reasons) AS reason FROM inc WHERE len(reasons) > 0
UNION ALL
SELECT 'fact', video_id, deploy_id, unnest(reasons) FROM fact_checks WHERE len(reasons) > 0
"""


def _trace_sql(flat: str, transcripts: str) -> str:
    return f"""
WITH run AS (SELECT max(deploy_id) AS run FROM api_responses),
rejects AS ({_rejects_sql(flat, transcripts)}),
loaded AS (SELECT video_id FROM video_stats, run WHERE deploy_id = run UNION
           SELECT f.video_id FROM ({flat}) f, run WHERE f.deploy_id = run AND f.video_id NOT IN (
             SELECT video_id FROM rejects WHERE target = 'fact' AND deploy_id = run)),
failed AS (SELECT video_id, reason FROM ({QUARANTINE_RESPONSES_SQL}), run WHERE deploy_id = run
           QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY fetched_at DESC, list_position(
             ['bad_id', 'http_status', 'bad_json', 'no_items'], reason)) = 1)
SELECT i.video_id, run AS deploy_id, CASE
    WHEN i.video_id IN (FROM loaded) THEN 'loaded'
    WHEN i.video_id NOT IN (SELECT video_id FROM api_responses WHERE deploy_id = run) THEN 'not_fetched'
    WHEN i.video_id NOT IN (SELECT video_id FROM ({flat}) WHERE deploy_id = run)
      THEN (SELECT reason FROM failed WHERE failed.video_id = i.video_id)
    ELSE coalesce((SELECT arg_min(reason, list_position(['no_publish_date', 'title_too_long', 'duration_too_long'], reason))
                   FROM rejects r WHERE r.video_id = i.video_id AND target = 'video' AND EXISTS (
                     FROM rejects n WHERE n.video_id = i.video_id AND n.deploy_id = run AND n.reason = 'no_video')),
                  (SELECT min(reason) FROM rejects r WHERE r.video_id = i.video_id AND r.deploy_id = run AND target = 'fact'))
  END AS outcome
FROM ({DISCOVER_VIDEO_IDS_SQL}) i, run
"""


def _new_facts_sql(flat: str, transcripts: str) -> str:
    """New fact rows without their ids (ids are any unused values)."""
    return f"""
WITH after AS ({_upsert_sql(flat, transcripts)}),
cand AS (
  SELECT fl.* FROM ({flat}) fl
  WHERE NOT EXISTS (SELECT 1 FROM video_stats s WHERE s.video_id = fl.video_id AND s.deploy_id = fl.deploy_id))
SELECT CAST(date_diff('day', DATE '2010-01-01', CAST(a.published_date AS DATE)) + 1 AS INTEGER) AS date_id,
       c.video_id, c.category_id, c.deploy_id, coalesce(c.views, 0) AS total_views,
       coalesce(c.likes, 0) AS total_likes, coalesce(c.comments, 0) AS total_comments,
       CAST(NULL AS VARCHAR) AS popularity_score, CAST(0 AS BIGINT) AS previous_week_views,
       CAST(0 AS BIGINT) AS previous_week_likes
FROM cand c JOIN after a ON a.video_id = c.video_id
WHERE CAST(a.published_date AS DATE) BETWEEN DATE '2010-01-01' AND DATE '2025-12-31'
  AND (c.category_id IS NULL OR c.category_id IN (SELECT category_id FROM categories))
"""


UPSERT_VIDEOS_SQL = _upsert_sql(FLATTEN_RESPONSES_SQL, ASSEMBLE_TRANSCRIPTS_SQL)
CONSTRAINT_REJECTS_SQL = _rejects_sql(FLATTEN_RESPONSES_SQL, ASSEMBLE_TRANSCRIPTS_SQL)
TRACE_LISTED_VIDEOS_SQL = _trace_sql(FLATTEN_RESPONSES_SQL, ASSEMBLE_TRANSCRIPTS_SQL)
# The rows load_snapshot_facts appends, without their (arbitrary) ids.
NEW_FACTS_SQL = _new_facts_sql(FLATTEN_RESPONSES_SQL, ASSEMBLE_TRANSCRIPTS_SQL)

# Against an empty warehouse the category dimension is the seed list.
SEED_CATEGORIES_SQL = "SELECT category_id, category_name FROM categories"
