"""Profiling and cleaning of the metadata export: nulls, missing tokens,
summary statistics, duplicates and imputation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from vidstack.operators.ranking import exact_percentiles, from_grid, quantile_grid

# Text cells that the export uses for "missing", compared exactly.
MISSING_TOKENS = ("", "NA", "null")
# Numeric columns of the metadata export that are summarised.
EXPORT_NUMERIC = ("views", "likes", "dislikes", "comment_count", "category_id")
# Engagement counts that imputation fills.
ENGAGEMENT_COUNTS = ("likes", "dislikes", "comment_count")


def _is_float(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (DoubleType, FloatType))


def is_null_or_nan(df: DataFrame, name: str) -> Column:
    col = F.col(name)
    return (col.isNull() | F.isnan(col)) if _is_float(df, name) else col.isNull()


def is_missing(df: DataFrame, name: str) -> Column:
    """NULL, NaN, or one of the missing-text tokens."""
    cond = is_null_or_nan(df, name)
    if isinstance(df.schema[name].dataType, StringType):
        cond = cond | F.col(name).isin(*MISSING_TOKENS)
    return cond


def _explode_rows(agg_row: DataFrame, rows: list[Column]) -> DataFrame:
    return agg_row.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column, in table order: Spark type, rows, NULL-or-NaN cells, others."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(is_null_or_nan(df, f.name)).alias(f"_n{i}") for i, f in enumerate(df.schema.fields)]
    counts = df.agg(*aggs)
    rows = [F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                     F.lit(f.dataType.simpleString()).alias("data_type"), F.col("_rows").alias("rows"),
                     F.col(f"_n{i}").alias("nulls"), (F.col("_rows") - F.col(f"_n{i}")).alias("non_null"))
            for i, f in enumerate(df.schema.fields)]
    return _explode_rows(counts, rows)


def count_missing_tokens(df: DataFrame) -> DataFrame:
    """Per column, cells that are NULL, NaN, '', 'NA' or 'null'."""
    counts = df.agg(*[F.count_if(is_missing(df, f.name)).alias(f"_m{i}") for i, f in enumerate(df.schema.fields)])
    rows = [F.struct(F.lit(f.name).alias("column_name"), F.col(f"_m{i}").alias("missing"))
            for i, f in enumerate(df.schema.fields)]
    return _explode_rows(counts, rows)


def numeric_columns(df: DataFrame, names: tuple[str, ...] | None = None) -> list[str]:
    if names:
        return list(names)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def _long_values(df: DataFrame, names: list[str]) -> DataFrame:
    """(column_name, value) pairs of present numeric values."""
    pairs = F.explode(F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(n).cast("double").alias("value"))
                                for n in names]))
    long = df.select(pairs.alias("p")).select("p.*")
    return long.where(F.col("value").isNotNull() & ~F.isnan("value"))


def _moments(long: DataFrame, *more: Column) -> DataFrame:
    return long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"), *more)


def _describe_frame(names: list[str], summaries: DataFrame) -> DataFrame:
    """One row for each named column, in order, also for those without values."""
    names_df = summaries.sparkSession.createDataFrame([(n, i) for i, n in enumerate(names)],
                                                      "column_name string, _i int")
    out = (names_df.join(summaries, "column_name", "left")
           .select("column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), "mean",
                   F.when(F.col("count") >= 2, F.col("std")).alias("std"), "min",
                   F.col("q0").alias("q25"), F.col("q1").alias("q50"), F.col("q2").alias("q75"), "max", "_i"))
    return out.orderBy("_i").drop("_i")


def describe_numeric(df: DataFrame, names: tuple[str, ...] | None = EXPORT_NUMERIC) -> DataFrame:
    """count, mean, sample std, min, exact interpolated quartiles and max per column."""
    cols = numeric_columns(df, names)
    long = _long_values(df, cols)
    quantiles = exact_percentiles(long, ["column_name"], "value", [0.25, 0.5, 0.75])
    return _describe_frame(cols, _moments(long).join(quantiles, "column_name", "left"))


def approx_describe_numeric(df: DataFrame, names: tuple[str, ...] | None = EXPORT_NUMERIC,
                            accuracy: int = 10_000) -> DataFrame:
    """As :func:`describe_numeric` with quartiles from a mergeable quantile
    sketch instead of a distributed sort; all in one aggregate over one scan."""
    cols = numeric_columns(df, names)
    summaries = _moments(_long_values(df, cols), quantile_grid("value", accuracy).alias("grid"))
    return _describe_frame(cols, summaries.withColumns(
        {f"q{i}": from_grid(F.col("grid"), F.col("count"), p) for i, p in enumerate((0.25, 0.5, 0.75))}))


def count_duplicates(df: DataFrame) -> DataFrame:
    """rows, distinct rows, and rows repeating an earlier identical row (NULL = NULL, NaN = NaN, text exactly).

    Rows are grouped by 128-bit digests.  Only rows whose digest repeats are
    compared as a whole, so texts of unique rows are never shuffled.
    """
    parts = [F.col(name) + F.lit(0.0).cast(df.schema[name].dataType) if _is_float(df, name) else F.col(name) for name in df.columns]
    digest = F.struct(*(F.xxhash64(F.lit(seed), *parts).alias(f"d{seed}") for seed in (0, 1)))
    groups = df.groupBy(digest.alias("_digest")).agg(F.count("*").alias("_n"))
    repeated = groups.where(F.col("_n") > 1).select("_digest")
    different = df.withColumn("_digest", digest).join(repeated, "_digest", "left_semi").drop("_digest").distinct()
    single = groups.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"), F.count_if(F.col("_n") == 1).alias("distinct_rows"))
    total = single.unionByName(different.agg(F.lit(0).cast("bigint").alias("rows"), F.count("*").alias("distinct_rows")))
    return total.agg(*(F.sum(name).cast("bigint").alias(name) for name in ("rows", "distinct_rows"))).withColumn(
        "duplicates", F.col("rows") - F.col("distinct_rows"))


def drop_duplicates(df: DataFrame) -> DataFrame:
    """One row per distinct row (full-row identity)."""
    return df.dropDuplicates()


def drop_missing(df: DataFrame) -> DataFrame:
    """Rows with no NULL, NaN, '', 'NA' or 'null' cell."""
    cond = F.lit(True)
    for name in df.columns:
        cond = cond & ~is_missing(df, name)
    return df.where(cond)


def _fill(df: DataFrame, values: dict[str, float | None]) -> DataFrame:
    out = df
    for name, value in values.items():
        fill = F.lit(value).cast(df.schema[name].dataType)
        out = out.withColumn(name, F.when(is_null_or_nan(df, name), fill).otherwise(F.col(name)))
    return out


def impute(df: DataFrame, strategy: str, names: tuple[str, ...] = ENGAGEMENT_COUNTS) -> DataFrame:
    """Replace NULL and NaN in ``names`` by the column mean, median or mode.

    The fill values are one scalar per column; they are computed by
    distributed aggregates and passed to the row expression as literals.
    """
    long = _long_values(df, list(names))
    if strategy == "mean":
        stats = long.groupBy("column_name").agg(F.avg("value").alias("v"))
    elif strategy == "median":
        stats = exact_percentiles(long, ["column_name"], "value", [0.5]).select("column_name", F.col("q0").alias("v"))
    elif strategy == "mode":
        counted = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
        stats = counted.groupBy("column_name").agg(F.max(F.struct("n", (-F.col("value")).alias("neg"))).alias("b"))
        stats = stats.select("column_name", (-F.col("b.neg")).alias("v"))
    else:
        raise ValueError(f"unknown strategy {strategy!r}")
    found = {r["column_name"]: r["v"] for r in stats.collect()}
    return _fill(df, {n: found.get(n) for n in names})
