"""Hard negatives against all inner products, and exact products from wide integers."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from finlytics.llm.negatives import PackedRows, hard_negatives

SCHEMA = "id long, label int, vector array<float>, size int, group string"


@pytest.mark.parametrize("largest", [1, 256, 100_000, 2**30])
def test_packed_products_are_exact(largest):
    random = np.random.default_rng(4)
    rows = random.integers(-largest, largest + 1, (5000, 7))
    vectors = random.integers(-largest, largest + 1, (5, 7))
    packed = PackedRows(rows, largest)
    for vector in [*vectors, np.zeros(7, np.int64), np.full(7, largest), np.full(7, -largest)]:
        assert (packed.products(vector) == rows @ vector).all()


def expected(rows, every, positives=5, negatives=3):
    usable = {}
    for id, label, vector, *_ in rows:
        if id is not None and label is not None and vector is not None and all(
                x is not None and np.isfinite(x) for x in vector):
            whole = [int(np.floor(256 * float(np.float32(x)))) for x in vector] + [0] * (4 - len(vector))
            usable[id] = min(usable.get(id, (label, whole)), (label, whole))
    found = set()
    for anchor, (label, vector) in usable.items():
        if anchor % every:
            continue
        scores = sorted((-int(np.dot(vector, other)), id, theirs) for id, (theirs, other) in usable.items())
        for loss, positive, _ in [s for s in scores if s[2] == label and s[1] != anchor][:positives]:
            near = [s for s in scores if s[2] != label and -50 * loss <= -100 * s[0] <= -95 * loss][:negatives]
            found |= {(anchor, positive, rank, id, -loss, -score) for rank, (score, id, _) in enumerate(near, 1)}
    return found


@pytest.mark.parametrize("block", [8192, 40])
def test_negatives_equal_all_products(spark, block):
    random = np.random.default_rng(11)
    rows = [(i, 0 if i % 3 else int(random.integers(1, 5)), np.round(random.normal(0.2, 0.3, 4), 1).tolist(), 1, "x")
            for i in range(400)]
    rows += [(i, 1, rows[10][2], 1, "x") for i in range(400, 440)]
    rows += [(440, None, [1.0] * 4, 1, "x"), (450, 1, None, 1, "x"), (460, 1, [1.0, None, 0.0, 0.0], 1, "x"),
             (470, 1, [float("nan")] * 4, 1, "x"), (480, 1, [float("inf")] * 4, 1, "x"), (490, 2, [0.5, 0.5], 1, "x"),
             (500, 2, [], 1, "x"), (None, 1, [1.0] * 4, 1, "x"), (510, 9, [0.4] * 4, 1, "x"), rows[20], rows[20],
             (30, 4, [0.1] * 4, 1, "x")]
    table = spark.createDataFrame(rows, SCHEMA)
    found = [tuple(r) for r in hard_negatives(table, F.col("id") % 10 == 0, block=block).collect()]
    assert len(found) == len(set(found)) > 100
    assert set(found) == expected(rows, 10)


def test_empty_table(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert hard_negatives(table, F.col("id") % 10 == 0).count() == 0
