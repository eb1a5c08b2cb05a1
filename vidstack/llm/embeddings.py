"""Near-duplicate embeddings by comparing all different vectors, block against block."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from vidstack.llm.components import components
from vidstack.llm.tables import read, written

# Different vectors of a block; a task holds two blocks.
BLOCK_ROWS = 16_384
COMPARED_AT_ONCE = 256


def unit(values: np.ndarray) -> np.ndarray:
    """Double-precision unit vectors; scaled first, so that no square overflows or vanishes."""
    values = values.astype(np.float64)
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def forest(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """At most one link for each node that connects the same nodes as all the given links."""
    nodes, at = np.unique(np.r_[left, right], return_inverse=True)
    a, b = at[:len(left)], at[len(left):]
    root = np.arange(len(nodes))
    while True:
        lower = np.minimum(root[a], root[b])
        following = root.copy()
        np.minimum.at(following, root[a], lower)
        np.minimum.at(following, root[b], lower)
        following = following[following]
        if (following == root).all():
            break
        root = following[root]
    changed = root != np.arange(len(nodes))
    return nodes[changed], nodes[root[changed]]


def linked_vectors(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """How many vectors each one is linked with, and the group that links reach.

    ``vectors`` has ``vec_id`` and ``embedding``.  Two rows are linked if their
    cosine is at least ``least``; all such pairs count.  Returns ``vec_id``,
    ``n_links``, ``component_id`` (the smallest ``vec_id`` reachable, its own
    included) and ``kept`` (whether that is its own).  Vectors that are NULL,
    empty or zero or that hold NULL or non-finite components have no links, and
    vectors of different lengths have none with each other.  Repeated rows are
    rows like any other.

    Equal vectors are one node with a count, so copies cost nothing.  A hash
    deals the nodes to blocks of bounded size, and each pair of blocks is
    compared once, by a matrix product.  Of the links found, a task returns only
    counts and a spanning forest.
    """
    single = vectors.schema["embedding"].dataType.simpleString() == "array<float>"
    kind = np.float32 if single else np.float64
    rows = vectors.select("vec_id", F.col("embedding").cast("array<float>" if single else "array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    # 128 bits tell different vectors apart.
    rows = rows.withColumn("alike", F.when(finite & F.exists("vector", lambda x: x != 0), F.array(
        F.xxhash64(F.lit(0), "vector"), F.xxhash64(F.lit(1), "vector"))))
    nodes = written(rows.where(F.col("alike").isNotNull()).groupBy("alike", "vector")
                    .agg(F.count("*").alias("times"), F.min("vec_id").alias("first"))
                    .select("*", F.monotonically_increasing_id().alias("node"), F.size("vector").alias("width")), "vectors")
    spans = [(row["width"], -(-row["count"] // BLOCK_ROWS)) for row in nodes.groupBy("width").count().collect()]
    if not spans:
        return rows.select("vec_id", F.lit(0).cast("bigint").alias("n_links"),
                           F.col("vec_id").cast("bigint").alias("component_id"), F.lit(True).alias("kept"))
    blocks = F.create_map(*(F.lit(x) for span in spans for x in span))[F.col("width")]

    def gather(table: pa.Table) -> pa.Table:
        return pa.table({name: table[name][:1] for name in ("width", "block", "blocks")} | {
            "nodes": [table["node"].to_numpy().tobytes()], "times": [table["times"].to_numpy().tobytes()],
            "points": [table["vector"].combine_chunks().flatten().to_numpy().tobytes()]})

    def compare(table: pa.Table) -> pa.Table:
        sides = [(np.frombuffer(row["nodes"], np.int64), np.frombuffer(row["times"], np.int64),
                  unit(np.frombuffer(row["points"], kind).reshape(-1, row["width"]))) for row in table.to_pylist()]
        (left, left_times, points), (right, right_times, others) = sides[0], sides[-1]
        left_links, right_links = np.zeros(len(left)), np.zeros(len(right))
        ends = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        for start in range(0, len(left), COMPARED_AT_ONCE):
            close = points[start:start + COMPARED_AT_ONCE] @ others.T >= least
            if len(sides) == 1:  # a block with itself: each pair once
                close &= np.arange(len(right)) > np.arange(start, start + len(close))[:, None]
            a, b = np.nonzero(close)
            a += start
            left_links += np.bincount(a, right_times[b], len(left))
            right_links += np.bincount(b, left_times[a], len(right))
            ends.append(forest(left[a], right[b]))
        node, other = forest(*map(np.concatenate, zip(*ends)))
        linked, links = np.r_[left, right], np.r_[left_links, right_links].astype(np.int64)
        linked, links = linked[links > 0], links[links > 0]
        return pa.table({"node": np.r_[linked, node], "links": np.r_[links, np.zeros(len(node), np.int64)],
                         "other": np.r_[linked, other]})

    gathered = (nodes.select("node", "times", "vector", "width", blocks.alias("blocks"))
                .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
                .groupBy("width", "block").applyInArrow(
                    gather, "width int, block int, blocks int, nodes binary, times binary, points binary"))
    cells = (gathered.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .groupBy("width", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high")))
    found = written(cells.applyInArrow(compare, "node bigint, links bigint, other bigint"), "found")
    totals = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    firsts = roots.join(nodes.select("node", "first"), "node").groupBy("root").agg(F.min("first").alias("reached"))
    labels = (nodes.select("alike", "node", "times", "first").join(totals, "node", "left")
              .join(roots.join(firsts, "root"), "node", "left")
              .select("alike", (F.col("times") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                      F.coalesce("reached", "first").alias("reached")))
    return (rows.select("vec_id", "alike").join(labels, "alike", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                    F.coalesce("reached", "vec_id").cast("bigint").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def embedding_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of all embeddings at a cosine of 0.9."""
    return linked_vectors(read(spark, root, "embeddings"))
