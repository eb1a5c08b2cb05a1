"""Hard negatives: rows of other labels that score just below an anchor's positives, by threshold joins."""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from vidstack.llm.tables import column, written

# Rows of a block; a task holds a block of rows and one of anchors.
BLOCK_ROWS = 32_768
LEAST_ROWS = 2_048
ANCHORS_AT_ONCE = 64
# Components that a row's index covers at a time.
STEP = 8
# What a row leaves out of the index can add at most this share of the lowest threshold.
LEFT_OUT = 0.3
# Rows that the first thresholds are estimated from, and how many times the wanted rows they should let through.
SAMPLE_ROWS = 4_096
FIRST, WIDER, ATTEMPTS = 4, 16, 4

ROWS = "row bigint, id bigint, label bigint, point array<double>"
ANCHORS = f"{ROWS}, tops array<double>, floors array<double>, lows array<double>"
FOUND = "row bigint, window int, other bigint, score double"


def joined(anchors: np.ndarray, rows: np.ndarray, lows: np.ndarray, may: np.ndarray
           ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, row and inner product of all allowed pairs (``may``) that reach the anchor's threshold in ``lows``.

    The components, those with most weight first, are an inverted index: a
    component lists the rows that need it.  A row doesn't list its last
    components if their norm, times the anchors', is too small to matter.
    Partial scores are added up component by component; only pairs whose score
    can still reach the threshold, by the norms of what is left out, are
    completed.
    """
    order = np.argsort(-np.square(rows).sum(axis=0), kind="stable")
    anchors, rows = anchors[:, order], rows[:, order]
    starts = np.arange(0, anchors.shape[1], STEP)

    def rests(points: np.ndarray) -> np.ndarray:
        squares = np.add.reduceat(np.square(points), starts, axis=1)
        return np.c_[np.sqrt(np.cumsum(squares[:, ::-1], axis=1)[:, ::-1]), np.zeros(len(points))] * (1 + 1e-9)

    anchor_rest, row_rest = rests(anchors), rests(rows)
    needed = row_rest[:, :-1] * anchor_rest[:, :-1].max(axis=0) >= LEFT_OUT * lows.min()
    depth = needed.sum(axis=1)
    by_depth = np.argsort(-depth, kind="stable")
    rows, depth, row_rest = rows[by_depth], depth[by_depth], row_rest[by_depth]
    scores = np.zeros((len(anchors), len(rows)))
    for step, start in enumerate(starts):
        listed = np.searchsorted(-depth, -step)
        scores[:, :listed] += anchors[:, start:start + STEP] @ rows[:listed, start:start + STEP].T
    bound = anchor_rest[:, depth] * row_rest[np.arange(len(rows)), depth]
    anchor, row = np.nonzero(may[:, by_depth] & (scores + bound >= lows[:, None]))
    score = scores[anchor, row]
    partial = np.flatnonzero(depth[row] < len(starts))
    for step, start in enumerate(starts):
        at = partial[depth[row[partial]] <= step]
        score[at] += np.einsum("ij,ij->i", anchors[anchor[at], start:start + STEP], rows[row[at], start:start + STEP])
    good = score >= lows[anchor]
    return anchor[good], by_depth[row[good]], score[good]


def first_of_each(group: np.ndarray, score: np.ndarray, name: np.ndarray, wanted: int) -> np.ndarray:
    """The places of each group's ``wanted`` highest scores, ties by the smaller name."""
    order = np.lexsort((name, -score, group))
    starts = np.flatnonzero(np.r_[True, group[order][1:] != group[order][:-1]]) if len(order) else order
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(np.r_[starts, len(order)]))
    return order[rank < wanted]


def matrix(part: pa.Table, name: str) -> np.ndarray:
    return part[name].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(part), -1)


def packed(table: pa.Table) -> pa.Table:
    """The rows of one part as one row."""
    sink = pa.BufferOutputStream()
    content = table.drop_columns(["part"]).combine_chunks()
    with pa.ipc.new_stream(sink, content.schema) as stream:
        stream.write_table(content)
    return pa.table({"part": table["part"][:1], "content": [sink.getvalue().to_pybytes()]})


def blocks(df: DataFrame, parts: int) -> DataFrame:
    return df.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(parts)).cast("int")).groupBy("part").applyInArrow(
        packed, "part int, content binary")


def best(rows: DataFrame, parts: int, anchors: DataFrame, total: int, sample: pa.Table, same: bool, wanted: int) -> DataFrame:
    """For every anchor and each of its windows the ``wanted`` best rows of the same label, or of other ones.

    ``rows`` holds ``total`` rows in so many ``parts``.  ``anchors`` has ``tops`` and ``floors``, the highest and lowest score of
    each window.  Returns ``FOUND`` with a ``rank``.  The first thresholds let
    through a few times the wanted rows, by the spread of the anchor's scores in
    ``sample``.  They are lowered for the windows that don't fill, in the end to
    the floor, so the sample decides about time only.
    """
    known, labels = matrix(sample, "point"), sample["label"].to_numpy()
    normal = NormalDist()

    def lowered(attempt: int):
        def of(batches):
            for batch in batches:
                part = pa.Table.from_batches([batch])
                tops, floors = matrix(part, "tops"), matrix(part, "floors")
                lows = floors.copy()
                scores = matrix(part, "point") @ known.T
                for i, label in enumerate(part["label"].to_pylist() if attempt < ATTEMPTS - 1 else []):
                    seen = scores[i][(labels == label) == same]
                    if len(seen) < 2 or not seen.std():
                        continue
                    share = FIRST * WIDER ** attempt * wanted / (total * len(seen) / len(known))
                    for window, top in enumerate(tops[i].tolist()):
                        above = 1 - normal.cdf((top - seen.mean()) / seen.std()) + share
                        if above < 1:
                            lows[i, window] = max(floors[i, window], seen.mean() + seen.std() * normal.inv_cdf(1 - above))
                at = part.schema.get_field_index("lows")
                yield from part.set_column(at, part.schema.field(at), pa.array(lows.tolist(), part["lows"].type)).to_batches()
        return of

    def search(table: pa.Table) -> pa.Table:
        sides = {row["side"]: pa.ipc.open_stream(row["content"]).read_all() for row in table.to_pylist()}
        if len(sides) < 2:
            return pa.table({"row": pa.array([], pa.int64()), "window": pa.array([], pa.int32()),
                             "other": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        asked, others = sides["anchors"], sides["rows"]
        points, names, kinds = matrix(others, "point"), others["id"].to_numpy(), others["label"].to_numpy()
        numbers = others["row"].to_numpy()
        found = []
        for start in range(0, len(asked), ANCHORS_AT_ONCE):
            some = asked.slice(start, ANCHORS_AT_ONCE)
            row, tops, lows = some["row"].to_numpy(), matrix(some, "tops"), matrix(some, "lows")
            may = ((some["label"].to_numpy()[:, None] == kinds) == same) & (row[:, None] != numbers)
            anchor, other, score = joined(matrix(some, "point"), points, lows.min(axis=1), may)
            for window in range(tops.shape[1]):
                inside = np.flatnonzero((score <= tops[anchor, window]) & (score >= lows[anchor, window]))
                at = inside[first_of_each(anchor[inside], score[inside], names[other[inside]], wanted)]
                found.append((row[anchor[at]], np.full(len(at), window), names[other[at]], score[at]))
        row, window, other, score = map(np.concatenate, zip(*found))
        return pa.table({"row": row, "window": pa.array(window, pa.int32()), "other": other, "score": score})

    in_order = Window.partitionBy("row", "window").orderBy(F.desc("score"), "other")
    done, asked = [], anchors
    for attempt in range(ATTEMPTS):
        asked = written(asked.mapInArrow(lowered(attempt), ANCHORS), "asked")
        count = asked.count()
        if not count:
            break
        anchor_parts = -(-count // BLOCK_ROWS)
        cells = (rows.select(F.lit("rows").alias("side"), "content", F.col("part").alias("r"), F.explode(
            F.sequence(F.lit(0), F.lit(anchor_parts - 1))).alias("a")).unionByName(
            blocks(asked, anchor_parts).select(F.lit("anchors").alias("side"), "content", F.col("part").alias("a"), F.explode(
                F.sequence(F.lit(0), F.lit(parts - 1))).alias("r"))))
        found = (cells.groupBy("a", "r").applyInArrow(search, FOUND)
                 .withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= wanted))
        full = F.col("size") >= wanted
        found = written(found, "found")
        # A window whose threshold is its floor has all there is; the others must be full, or are searched again.
        windows = asked.select("row", F.posexplode(F.arrays_zip("lows", "floors")).alias("window", "at")).join(
            found.groupBy("row", "window").agg(F.count("*").alias("size")), ["row", "window"], "left")
        again = windows.groupBy("row").agg(F.bool_or(~F.coalesce(full, F.lit(False)) & (
            F.col("at.lows") > F.col("at.floors"))).alias("again"))
        state = written(again.where("again").select("row"), "again")
        done.append(found.join(state, "row", "left_anti"))
        asked = asked.join(state, "row", "left_semi")
    result = done[0]
    for more in done[1:]:
        result = result.unionByName(more)
    return result


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80,
                   scale: int = 256) -> DataFrame:
    """Every anchor's best rows of its own label, each with the best rows of other labels that don't beat it.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``anchor`` says
    which rows are anchors.  A score is the inner product of the components
    times ``scale``, rounded down; scores are exact up to 2 ** 53.  Higher ones
    come first, ties by smaller ``vec_id``.  An anchor has its first
    ``positives`` other rows of the same label.  A negative of a positive has
    another label and scores from ``least_percent`` of the positive's score to
    all of it; the first ``negatives`` are returned, with ``rank`` from 1.
    Positives without any, such as those with scores under 0, give no row.

    Rows with a NULL id or label, a NULL or empty vector, or NULL or non-finite
    components take no part.  Repeated rows are rows like any other.  All
    vectors have one length.  Other columns don't matter.
    """
    point = column(vectors, "embedding").cast("array<double>")
    finite = F.forall(point, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(finite & (F.size(point) > 0) & column(vectors, "label").isNotNull() & column(vectors, "vec_id").isNotNull())
    table = written(usable.select(
        F.monotonically_increasing_id().alias("row"), column(vectors, "vec_id").cast("bigint").alias("id"),
        column(vectors, "label").cast("bigint").alias("label"),
        F.transform(point, lambda x: F.floor(x * scale).cast("double")).alias("point"), anchor.alias("anchor")), "points")
    rows, total = table.drop("anchor"), table.count()
    nothing = vectors.sparkSession.createDataFrame(
        [], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint")
    if not total:
        return nothing
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    parts = max(-(-total // BLOCK_ROWS), min(cores, -(-total // LEAST_ROWS)))
    in_blocks = written(blocks(rows, parts), "blocks")
    sample = rows.orderBy(F.xxhash64("row")).limit(SAMPLE_ROWS).toArrow()
    whole = [F.array(F.lit(value)).alias(name) for name, value in (
        ("tops", float("inf")), ("floors", float("-inf")), ("lows", float("-inf")))]
    anchors = written(table.where("anchor").drop("anchor"), "anchors")
    if anchors.isEmpty():
        return nothing
    close = written(best(in_blocks, parts, anchors.select("*", *whole), total, sample, True, positives), "positives")
    # Windows in order of rank; scores are whole numbers, so are the lowest ones allowed.
    ranked = close.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("rank", F.col("other").alias("positive_id"), "score")))
                                      .alias("ranked"))
    unused = F.array_repeat(F.lit(float("-inf")), positives - F.size("ranked"))
    windows = anchors.join(ranked, "row").withColumn("tops", F.concat("ranked.score", unused))
    floors = F.transform("tops", lambda top: F.when(top > float("-inf"), F.ceil(top * least_percent / 100)).otherwise(float("inf")))
    asked = windows.select("row", "id", "label", "point", "tops", floors.cast("array<double>").alias("floors"),
                           floors.cast("array<double>").alias("lows"))
    far = best(in_blocks, parts, asked, total, sample, False, negatives)
    return (far.join(windows.select("row", F.col("id").alias("anchor_id"), "ranked"), "row")
            .withColumn("positive", F.get("ranked", "window"))
            .select("anchor_id", "positive.positive_id", F.col("rank").cast("int").alias("rank"), F.col("other").alias("negative_id"),
                    F.col("positive.score").cast("bigint").alias("positive_score"), F.col("score").cast("bigint").alias("negative_score")))
