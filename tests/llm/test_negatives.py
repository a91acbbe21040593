"""Hard negatives against a plain search over all pairs."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from encore.llm import negatives


@pytest.mark.parametrize("most", [3, 200, 40_000, 1 << 40, 1 << 62])
def test_packed_products_are_exact(most):
    draw = random.Random(most)
    a, v = ([[draw.randint(-most, most) for _ in range(9)] for _ in range(count)] for count in (5, 23))
    want = [[sum(x * y for x, y in zip(p, q)) for q in v] for p in a]
    want = [[max(-(1 << 63), min((1 << 63) - 1, x)) for x in row] for row in want]
    assert negatives.packed_products(np.array(a), np.array(v)).tolist() == want
    assert negatives.packed_products(np.array(a), np.array(v[:1])).tolist() == [row[:1] for row in want]


def plainly(rows):
    sound = [(i, y, [math.floor(256 * x) for x in v]) for i, y, v in rows if i is not None and y is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    score = lambda p, q: sum(x * y for x, y in zip(p, q))
    out = []
    for anchor, label, vector in {i: (i, y, v) for i, y, v in sound if i % 10 == 0}.values():
        ranked = sorted((-score(vector, v), i, y) for i, y, v in sound if i != anchor)
        for s, positive, _ in [row for row in ranked if row[2] == label][:5]:
            hard = [row for row in ranked if row[2] != label and 80 * -s <= 100 * -row[0] <= 100 * -s][:5]
            out += [(anchor, positive, k, i, -s, -n) for k, (n, i, _) in enumerate(hard, 1)]
    return sorted(out)


def made_up_vectors():
    """Vectors around a few centres, with ties, odd values and vectors of other lengths among them."""
    draw = random.Random(8)
    centres = [[draw.gauss(0, 0.3) for _ in range(6)] for _ in range(4)]
    rows = []
    for i in range(400):
        label = draw.randrange(4)
        vector = [x + draw.gauss(0, 0.2) for x in centres[label]]
        rows.append((i, label, [round(x, 1) for x in vector] if i % 3 else vector))
    rows[20] = (20, None, [1.0])
    rows[30:34] = [(30, 1, None), (31, 1, [0.5, None]), (32, 1, [float("nan")]), (33, 1, [float("inf"), 1.0])]
    rows[40:43] = [(40, 1, [0.5]), (41, 1, []), (42, 2, [0.5] * 9)]
    return rows + [(None, 1, [1.0])]


def test_negatives_equal_those_of_a_plain_search(spark, monkeypatch):
    rows = made_up_vectors()
    for fewest, anchors in ((1 << 10, 1 << 14), (50, 7)):
        monkeypatch.setattr(negatives, "FEWEST_VECTORS", fewest)
        monkeypatch.setattr(negatives, "MOST_ANCHORS", anchors)
        table = spark.createDataFrame([(*row, "x") for row in rows], "vec_id long, label int, embedding array<double>, score string")
        found = negatives.hard_negatives(table.repartition(3), F.col("vec_id") % 10 == 0)
        assert sorted(map(tuple, found.collect())) == plainly(rows)
    assert negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0
