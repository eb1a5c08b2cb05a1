"""Global ranks and exact quantiles without funnelling data through one task.

Ranks: range-partition the distinct values, count each partition, turn the
small table of counts into offsets, and add each row's position inside its
partition.  Quantiles: count the values in ever narrower bins.  Work and memory
per task stay bounded however many rows share a group.
"""

from __future__ import annotations

import math
import sys

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidstack.session import checkpoint_root


def _num_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _ranged(df: DataFrame, sort_cols: list[str]) -> DataFrame:
    """Range-partition ``df`` by ``sort_cols``, tag partitions, and materialise.

    The checkpoint fixes the sampled range bounds, so the partition counts and
    the rows they describe come from the same partitioning even when a task
    is re-run on another executor.
    """
    checkpoint_root(df.sparkSession)
    tagged = df.repartitionByRange(_num_partitions(df), *sort_cols).withColumn("_pid", F.spark_partition_id())
    return tagged.checkpoint(eager=True)


def dense_codes(values: DataFrame, value_col: str, group_cols: list[str] | None = None,
                code_col: str = "code") -> DataFrame:
    """Zero-based rank of each distinct value in sort order, per group.

    Equivalent to ``dense_rank() - 1`` over the whole table, computed without
    a single-partition window.
    """
    groups = group_cols or []
    distinct = values.select(*groups, value_col).where(F.col(value_col).isNotNull()).distinct()
    ranged = _ranged(distinct, groups + [value_col])
    sizes = ranged.groupBy(*groups, "_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    inside = Window.partitionBy("_pid", *groups).orderBy(value_col)
    numbered = ranged.withColumn("_rn", F.row_number().over(inside))
    return (numbered.join(offsets, groups + ["_pid"], "inner")
            .select(*groups, value_col, (F.col("_off") + F.col("_rn") - 1).cast("bigint").alias(code_col)))


# Counted parts of an interval that still holds a wanted rank.
BINS = 1024
# So few values are counted one by one instead.
FEW = 50_000
LARGEST = sys.float_info.max


def exact_percentiles(df: DataFrame, group_cols: list[str], value_col: str,
                      probs: list[float]) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics.

    For each group with n present values (NULL and NaN ignored) and each p,
    the quantile sits at position p(n - 1) of the sorted values.  Output: group
    columns, then ``q0``, ``q1``, ... in the order of ``probs``; groups without
    values are absent.  Groups are few, such as the columns of a table.

    Nothing is sorted or moved: values are counted in some thousand bins on the
    map side, and only bins that hold a wanted rank are divided again, until
    each has one value or few are left.  Every pass reads ``df`` anew, so give it cheap ones.
    """
    value = F.col(value_col).cast("double")
    present = df.where(value.isNotNull() & ~F.isnan(value)).select(*group_cols, value.alias("_v"))
    totals = present.groupBy(*group_cols).agg(F.count("*").alias("n"), F.min("_v").alias("low"), F.max("_v").alias("high")).collect()
    groups = [tuple(row[name] for name in group_cols) for row in totals if row["n"]]
    places = [[p * (row["n"] - 1) for p in probs] for row in totals if row["n"]]
    # Ranks still open in each interval: (group, lowest, highest value, values below it, values in it).
    at: dict[tuple[int, float, float, int, int], set[int]] = {
        (i, row["low"], row["high"], 0, row["n"]): {f(place) for place in places[i] for f in (math.floor, math.ceil)}
        for i, row in enumerate(row for row in totals if row["n"])}
    found: dict[tuple[int, int], float] = {}
    kinds = {field.name: field.dataType.simpleString() for field in df.schema}
    named = [f"_g{i}" for i in range(len(group_cols))]
    schema = ", ".join([*(f"{new} {kinds[name]}" for new, name in zip(named, group_cols)),
                        "_at int, _low double, _high double, _start double, _width double"])
    while at:
        for (i, low, high, _, _), ranks in at.items():
            if low == high:
                found.update({(i, rank): low for rank in ranks})
        intervals = [(key, ranks) for key, ranks in at.items() if key[1] != key[2]]
        at = {}
        if not intervals:
            break
        rows = []
        for number, ((i, low, high, _, _), _) in enumerate(intervals):
            start = max(low, -LARGEST) / 4
            rows.append((*groups[i], number, low, high, start, min(high, LARGEST) / 4 - start))
        # At most two intervals for each group and quantile.
        asked = F.broadcast(df.sparkSession.createDataFrame(rows, schema))
        inside = (F.col("_v") >= F.col("_low")) & (F.col("_v") <= F.col("_high"))
        for name, new in zip(group_cols, named):
            inside &= F.col(name).eqNullSafe(F.col(new))
        part = (F.when(F.col("_v") == F.col("_low"), -1).when(F.col("_v") == F.col("_high"), BINS)
                .otherwise(F.least(F.floor((F.col("_v") / 4 - F.col("_start")) / F.col("_width") * BINS), F.lit(BINS - 1))))
        if sum(key[4] for key, _ in intervals) <= FEW:
            part = F.col("_v")
        counted: dict[int, list] = {}
        for row in (present.join(asked, inside).groupBy("_at", part.cast("double").alias("part")).agg(
                F.count("*").alias("n"), F.min("_v").alias("low"), F.max("_v").alias("high")).collect()):
            counted.setdefault(row["_at"], []).append((row["part"], row["n"], row["low"], row["high"]))
        for number, ((i, _, _, below, _), ranks) in enumerate(intervals):
            for _, count, low, high in sorted(counted[number]):
                if here := {rank for rank in ranks if below <= rank < below + count}:
                    at[i, low, high, below, count] = here
                below += count

    def quantile(i: int, place: float) -> float:
        low, high = found[i, math.floor(place)], found[i, math.ceil(place)]
        return low if low == high else low + (place - math.floor(place)) * (high - low)

    result = [(*group, *(quantile(i, place) for place in places[i])) for i, group in enumerate(groups)]
    return df.sparkSession.createDataFrame(result, ", ".join(
        [*(f"`{name}` {kinds[name]}" for name in group_cols), *(f"q{i} double" for i in range(len(probs)))]))


# The sketch of a group is read at this many evenly spaced shares, and every group picks among them.
GRID = 1000


def quantile_grid(value_col: str, accuracy: int = 10_000) -> Column:
    """Aggregate: the group's values at all shares i / GRID, from a mergeable sketch combined on the map side."""
    return F.percentile_approx(value_col, [i / GRID for i in range(GRID + 1)], accuracy)


def from_grid(grid: Column, count: Column, p: float) -> Column:
    """The present value whose rank is nearest to p(count - 1).

    The sketch answers share q with the value of rank ceil(q count), so the
    middle of the wanted rank's share is looked up.  In small groups that is
    the wanted value itself, in large ones a value within 0.1% of its rank.
    """
    rank = F.floor(F.lit(p) * (count - 1) + 0.5)
    return F.get(grid, F.round((rank + 0.5) / count * GRID).cast("int"))


def approx_member_quantiles(df: DataFrame, group_cols: list[str], value_col: str, probs: list[float],
                            accuracy: int = 10_000) -> DataFrame:
    """Per group: count of present values and, per p, a present value whose rank is close to p(n - 1)."""
    present = df.where(F.col(value_col).isNotNull() & ~F.isnan(F.col(value_col).cast("double")))
    sketch = present.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("count"),
                                              quantile_grid(value_col, accuracy).alias("_grid"))
    return sketch.select(*group_cols, "count", *[from_grid(F.col("_grid"), F.col("count"), p).alias(f"q{i}")
                                                 for i, p in enumerate(probs)])
