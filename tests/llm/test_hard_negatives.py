import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tablerank.llm import hard_negatives
from tablerank.llm.hard_negatives import scan

SCHEMA = "vec_id long, embedding array<double>, label int, score string, id int, size int"


def plain(rows, anchors, positives=5, negatives=10):
    """The same result from all pairs."""
    usable = {}
    for i, v, label, *_ in rows:
        if i is None or v is None or label is None or any(x is None or not math.isfinite(x) or abs(x) > 1e6 for x in v):
            continue
        row = (label, [math.floor(256 * x) for x in v])
        usable[i] = min(usable.get(i, row), row)
    found = []
    for a in filter(anchors, usable):
        label, own = usable[a]
        scores = sorted(
            (-sum(x * y for x, y in zip(own, v, strict=True)), i, other == label)
            for i, (other, v) in usable.items()
            if i != a and len(v) == len(own)
        )
        for p, positive, _ in [s for s in scores if s[2]][:positives]:
            near = [(i, -n) for n, i, same in scores if not same and -30 * p <= -100 * n <= -90 * p][:negatives]
            found += [(a, positive, rank, i, -p, n) for rank, (i, n) in enumerate(near, 1)]
    return sorted(found)


@pytest.mark.parametrize("spread", [0.02, 1.0])
def test_negatives_equal_those_of_all_pairs(spark, monkeypatch, spread):
    for name, value in {"BLOCK_GROWTH": 4, "LARGEST_GROUP": 12, "TREE_SIZE": 8, "TILE_ROWS": 16}.items():
        monkeypatch.setattr(hard_negatives, name, value)
    rng = np.random.default_rng(4)
    middles = rng.standard_normal((6, 8))
    rows = [
        (i, (middles[i % 6] + spread * rng.standard_normal(8)).tolist(), int(rng.integers(4)), "x", -1, -1) for i in range(400)
    ]
    rows += [(i, rows[i % 40][1], i % 4, "x", -1, -1) for i in range(400, 480)]  # equal vectors
    odd = [None, [], [0.0] * 8, [None] * 8, [math.nan] * 8, [math.inf] * 8, [1e30] * 8, [1.0] * 5, [2.0] * 5, [-1.0] * 8]
    rows += [(i, v, i % 3, "x", -1, -1) for i, v in enumerate(odd * 2, 1000)]
    rows += [(2000, rows[0][1], None, "x", -1, -1), (None, rows[0][1], 1, "x", -1, -1), rows[5], (6, rows[7][1], 0, "x", -1, -1)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = hard_negatives.hard_negatives(df, F.col("vec_id") % 7 == 0)
    assert sorted(map(tuple, found.collect())) == plain(rows, lambda i: i % 7 == 0)


def test_bounds_save_scores_for_anchors_that_are_alike():
    rng = np.random.default_rng(8)
    base = rng.integers(-200, 200, 16)

    def table(first, count):
        vectors = (base + rng.integers(-2, 3, (count, 16))) * np.where(np.arange(count) % 9 == 0, 1, -1)[:, None]
        ids = pa.array(np.arange(first, first + count))
        return pa.table({"id": ids, "label": pa.array(np.zeros(count, np.int64)), "vector": vectors.tolist()})

    anchors = table(0, 180).take(list(range(0, 180, 9))).append_column("windows", pa.array([[{"low": 1, "high": 2**62}]] * 20))
    rows = table(1000, 3000)
    found, computed = scan(rows, anchors, 5, same_label=True)
    assert found.num_rows == 100
    assert computed < 3000 * 20 / 4


def test_scores_beyond_double_precision():
    rows = pa.table({"id": [1, 2], "label": [0, 0], "vector": [[2**30, 1], [2**30, 2]]})
    anchor = pa.table({"id": [9], "label": [0], "vector": [[2**30, 1]], "windows": [[{"low": 0, "high": 2**62}]]})
    assert scan(rows, anchor, 1, same_label=True)[0].to_pylist() == [{"anchor_id": 9, "id": 2, "score": 2**60 + 2}]


def test_no_anchors_and_no_rows(spark):
    df = spark.createDataFrame([(1, [1.0], 2, "x", 1, 1), (2, [1.0], 3, "x", 1, 1)], SCHEMA)
    assert hard_negatives.hard_negatives(df, F.lit(False)).count() == 0
    assert hard_negatives.hard_negatives(df, F.lit(True)).count() == 0
    assert hard_negatives.hard_negatives(df.limit(0), F.lit(True)).count() == 0
