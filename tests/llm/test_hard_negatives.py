"""Hard negatives against a comparison of every anchor with every row."""

import numpy as np
from pyspark.sql import functions as F

from vidstack.llm import hard_negatives

SCHEMA = "vec_id bigint, label int, embedding array<float>, row string"


def plain(rows, every, positives=5, negatives=5):
    rows = [(i, label, np.floor(256 * np.array(v, np.float32).astype(float)).astype(np.int64))
            for i, label, v, *_ in rows if v and None not in v and np.isfinite(v).all() and label is not None]
    found = []
    for i, label, vector in rows:
        if i % every:
            continue
        scores = sorted((-int(vector @ other), j, kind) for j, kind, other in rows if j != i)
        for score, j, _ in [x for x in scores if x[2] == label][:positives]:
            fit = [x for x in scores if x[2] != label and 80 * -score <= 100 * -x[0] <= 100 * -score][:negatives]
            found += [(i, j, rank, name, -score, -other) for rank, (other, name, _) in enumerate(fit, 1)]
    return sorted(found)


def mined(spark, rows, every):
    table = spark.createDataFrame(rows, SCHEMA)
    return sorted(map(tuple, hard_negatives.hard_negatives(table, F.col("vec_id") % every == 0).collect()))


def test_equal_to_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 500)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(30, 20))
    points = centres[rng.integers(0, 30, 3000)] + rng.normal(size=(3000, 20)) * 0.7
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    points[:400] = points[0]  # a third copy of the same vector among different labels
    # Label 7 has three rows only; the last rows are odd ones.
    rows = [(i, 7 if i in (20, 21, 22) else int(rng.integers(0, 6)), v.tolist(), "x") for i, v in enumerate(points)]
    odd = [(3000, 1, None, None), (3020, None, points[5].tolist(), None), (3040, 1, [float("nan")] * 20, None),
           (3060, 1, [None] * 20, None), (3080, 1, [0.0] * 20, None), (3100, 2, (-points[5]).tolist(), None)]
    assert mined(spark, rows + odd, 20) == plain(rows + odd, 20)


def test_small_and_empty_tables(spark):
    assert mined(spark, [], 1) == []
    assert mined(spark, [(1, 0, [1.0, 0.0], None)], 2) == []
    rows = [(0, 0, [1.0, 0.0], None), (1, 0, [0.9, 0.1], None), (2, 1, [0.8, 0.0], None), (3, 1, [0.1, 0.0], None)]
    assert mined(spark, rows, 1) == plain(rows, 1)


def test_thresholds_lose_no_pair():
    rng = np.random.default_rng(6)
    anchors, rows = rng.integers(-50, 50, (40, 30)), rng.integers(-50, 50, (900, 30)) * (np.arange(30) < 12)
    may = rng.random((40, 900)) < 0.5
    for low in (-np.inf, 0, 5000, 20_000):
        lows = np.full(40, float(low)) + rng.integers(0, 100, 40)
        anchor, row, score = hard_negatives.joined(anchors.astype(float), rows.astype(float), lows, may)
        truth = anchors @ rows.T
        assert set(zip(anchor.tolist(), row.tolist())) == set(zip(*(x.tolist() for x in np.nonzero(may & (truth >= lows[:, None])))))
        assert (score == truth[anchor, row]).all()
