"""Profiling and offline cleaning jobs over the metadata export."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from vidstack.functions.dates import DEFAULT_AS_OF
from vidstack.operators import profiling as ops
from vidstack.operators.features import clean_dataset as clean_op
from vidstack.session import scratch_path
from vidstack.sources.files import read_csv, write_csv
from vidstack.sources.tables import CLEAN_DATASET, Tables


def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    return ops.profile_columns(Tables(spark, root).raw_metadata)


def describe_numeric(spark: SparkSession, root: str) -> DataFrame:
    return ops.describe_numeric(Tables(spark, root).raw_metadata)


def approx_describe_numeric(spark: SparkSession, root: str) -> DataFrame:
    return ops.approx_describe_numeric(Tables(spark, root).raw_metadata)


def count_missing_tokens(spark: SparkSession, root: str) -> DataFrame:
    return ops.count_missing_tokens(Tables(spark, root).raw_metadata)


def count_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return ops.count_duplicates(Tables(spark, root).raw_metadata)


def drop_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return ops.drop_duplicates(Tables(spark, root).raw_metadata)


def drop_missing(spark: SparkSession, root: str) -> DataFrame:
    return ops.drop_missing(Tables(spark, root).raw_metadata)


def _impute(spark: SparkSession, root: str, strategy: str) -> DataFrame:
    raw = Tables(spark, root).raw_metadata.select("video_id", "views", "likes", "dislikes", "comment_count")
    return ops.impute(raw, strategy)


def impute_mean(spark: SparkSession, root: str) -> DataFrame:
    return _impute(spark, root, "mean")


def impute_median(spark: SparkSession, root: str) -> DataFrame:
    return _impute(spark, root, "median")


def impute_mode(spark: SparkSession, root: str) -> DataFrame:
    return _impute(spark, root, "mode")


def clean_dataset(spark: SparkSession, root: str, out: str | None = None,
                  as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Clean the export into the fourteen-column table, write it as CSV and
    return it read back from that file."""
    target = out or scratch_path(spark, "clean-dataset")
    write_csv(clean_op(Tables(spark, root).raw_metadata, as_of), target)
    return read_csv(spark, target, CLEAN_DATASET)


# Reference SQL (DuckDB dialect, tables registered as views by name) stating
# what the jobs above return.  NaN counts as missing alongside NULL; it is
# detected through its text form, which DuckDB does not push into the scan.

_EXPORT_COLUMNS = [("video_id", "string"), ("title", "string"), ("tags", "string"), ("views", "bigint"),
                   ("likes", "double"), ("dislikes", "double"), ("comment_count", "double"),
                   ("published_at", "string"), ("duration", "string"), ("category_id", "int")]


def _null_or_nan(col: str, kind: str) -> str:
    return f"({col} IS NULL OR lower(CAST({col} AS VARCHAR)) IN ('nan', '-nan'))" if kind == "double" \
        else f"({col} IS NULL)"


def _missing(col: str, kind: str) -> str:
    extra = f" OR {col} IN ('', 'NA', 'null')" if kind == "string" else ""
    return f"({_null_or_nan(col, kind)}{extra})"


PROFILE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS position, '{c}' AS column_name, '{k}' AS data_type, count(*) AS rows, "
    f"count(*) FILTER (WHERE {_null_or_nan(c, k)}) AS nulls, "
    f"count(*) - count(*) FILTER (WHERE {_null_or_nan(c, k)}) AS non_null FROM raw_metadata"
    for i, (c, k) in enumerate(_EXPORT_COLUMNS))

COUNT_MISSING_TOKENS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_missing(c, k)}) AS missing FROM raw_metadata"
    for c, k in _EXPORT_COLUMNS)

DESCRIBE_NUMERIC_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(v) AS count, avg(v) AS mean, "
    f"CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min, "
    f"quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max "
    f"FROM (SELECT CAST({c} AS DOUBLE) AS v FROM raw_metadata WHERE NOT {_null_or_nan(c, k)})"
    for c, k in _EXPORT_COLUMNS if c in ("views", "likes", "dislikes", "comment_count", "category_id"))

_ALL = ", ".join(c for c, _ in _EXPORT_COLUMNS)

COUNT_DUPLICATES_SQL = f"""
SELECT count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT {_ALL} FROM raw_metadata)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT {_ALL} FROM raw_metadata)) AS duplicates
FROM raw_metadata
"""

DROP_DUPLICATES_SQL = f"SELECT DISTINCT {_ALL} FROM raw_metadata"

DROP_MISSING_SQL = f"""
SELECT {_ALL} FROM raw_metadata WHERE NOT ({' OR '.join(_missing(c, k) for c, k in _EXPORT_COLUMNS)})
"""

_FILLED = ("likes", "dislikes", "comment_count")


def _impute_sql(fill) -> str:
    cols = ", ".join(f"CASE WHEN {_null_or_nan(c, 'double')} THEN {fill(c)} ELSE {c} END AS {c}" for c in _FILLED)
    return f"SELECT video_id, views, {cols} FROM raw_metadata"


def _present(c: str) -> str:
    return f"FROM raw_metadata WHERE NOT {_null_or_nan(c, 'double')}"


IMPUTE_MEAN_SQL = _impute_sql(lambda c: f"(SELECT avg({c}) {_present(c)})")
IMPUTE_MEDIAN_SQL = _impute_sql(lambda c: f"(SELECT quantile_cont({c}, 0.5) {_present(c)})")
IMPUTE_MODE_SQL = _impute_sql(
    lambda c: f"(SELECT {c} {_present(c)} GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)")


def _clock_seconds(col: str) -> str:
    part = "coalesce(TRY_CAST(nullif(regexp_extract({c}, '(\\d+){u}', 1), '') AS BIGINT), 0)"
    return (f"CASE WHEN {col} IS NULL OR {col} = '' THEN 0 "
            f"WHEN regexp_full_match({col}, 'PT(\\d+H)?(\\d+M)?(\\d+S)?') AND {col} <> 'PT' THEN "
            f"{part.format(c=col, u='H')} * 3600 + {part.format(c=col, u='M')} * 60 + {part.format(c=col, u='S')} END")


_PUBLISHED = ("CASE WHEN regexp_full_match(published_at, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}Z') "
              "THEN try_strptime(published_at, '%Y-%m-%dT%H:%M:%SZ') END")

CLEAN_DATASET_SQL = f"""
WITH kept AS (
  SELECT DISTINCT {_ALL} FROM raw_metadata
  WHERE coalesce(contains(lower(tags), 'ted'), false)
    AND NOT ({' OR '.join(_missing(c, k) for c, k in _EXPORT_COLUMNS)})),
derived AS (
  SELECT *, {_PUBLISHED} AS published,
         CAST(floor((epoch_us(TIMESTAMP '2024-01-31 00:00:00') - epoch_us({_PUBLISHED})) / 86400000000.0)
              AS BIGINT) AS d
  FROM kept),
cats AS (SELECT category_id, CAST(row_number() OVER (ORDER BY category_id) - 1 AS BIGINT) AS code
         FROM (SELECT DISTINCT category_id FROM derived)),
tag_codes AS (SELECT tags, CAST(row_number() OVER (ORDER BY tags) - 1 AS BIGINT) AS code
              FROM (SELECT DISTINCT tags FROM derived))
SELECT title, CAST(length(title) AS INTEGER) AS title_length, views,
       CASE WHEN views <> 0 THEN likes / views END AS likes_to_views, likes, comment_count,
       CASE WHEN views <> 0 THEN comment_count / views END AS comment_to_views,
       {_clock_seconds('duration')} AS duration_seconds,
       CASE WHEN d = 0 THEN 1 ELSE d END AS days_since_published,
       CAST(year(published) AS INTEGER) AS published_Year, CAST(month(published) AS INTEGER) AS published_Month,
       CAST(day(published) AS INTEGER) AS published_Day,
       c.code AS gecodeerde_categorie, t.code AS gecodeerde_tags
FROM derived JOIN cats c USING (category_id) JOIN tag_codes t USING (tags)
"""
