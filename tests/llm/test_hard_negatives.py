"""Hard negatives against a plain search with Python's integers, on made-up vectors with odd cases."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tremorspark.llm import hard_negatives as mining

SCHEMA = "vec_id long, embedding array<float>, label int, number string, wanted string"


def _plain(rows, is_anchor):
    usable = [(i, k, [math.floor(256 * x) for x in v], l) for i, (k, v, l) in enumerate(rows)
              if l is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, key, vector, label in usable:
        if key is None or not is_anchor(key):
            continue
        ranked = sorted(((-sum(map(int.__mul__, vector, v)), math.inf if k is None else k, j, l) for j, k, v, l in usable if j != i))
        for score, positive, _, _ in [r for r in ranked if r[3] == label][:5]:
            fits = [r for r in ranked if r[3] != label and 30 * -score <= 100 * -r[0] <= 90 * -score][:10]
            out += [(key, positive, rank, k, -score, -s) for rank, (s, k, _, _) in enumerate(fits, 1)]
    return sorted(out)


def _rows(scale=1.0, count=400, dimensions=7):
    pick = np.random.default_rng(3)
    rows = [(i, [float(np.float32(x)) for x in pick.normal(0, 0.2, dimensions) * scale], int(i % 3)) for i in range(count)]
    same = rows[5][1]
    return rows + [(count + i, same, i % 3) for i in range(30)] + [
        (-1, None, 1), (-2, same, None), (-3, [None, *same[1:]], 1), (-4, [math.nan, *same[1:]], 1), (-5, [math.inf, *same[1:]], 1)]


@pytest.mark.parametrize("scale", [1.0, 3e4, 1e-4])
def test_results_equal_a_plain_search(spark, monkeypatch, scale):
    monkeypatch.setattr(mining, "LEAST_ROWS", 100)
    rows = _rows(scale)
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA).repartition(3)
    found = mining.hard_negatives(table, F.col("vec_id") % 20 == 0)
    names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, found.select(names).collect())) == _plain(rows, lambda key: key % 20 == 0)


def test_repeated_anchors_and_empty_tables(spark):
    rows = [(0, [1.0], 1), (0, [1.0], 1), (1, [0.5], 2), (2, [0.25, 9.0], 2), (None, [0.75], 2)]
    table = spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA)
    found = sorted(tuple(r)[:5] for r in mining.hard_negatives(table, F.col("vec_id") == 0).fillna(-1).collect())
    one = [(0, 0, 1, -1, 65536), (0, 0, 2, 1, 65536)]
    assert found == sorted(one * 2)
    assert mining.hard_negatives(table.where("false"), F.col("vec_id") == 0).count() == 0


@pytest.mark.parametrize("largest", [1, 300, 2**20, 2**31 - 1, 2**70])
def test_packed_products_are_exact(largest):
    pick = random.Random(largest)
    draw = lambda n: np.array([[pick.randint(-largest, largest) for _ in range(5)] for _ in range(n)], np.int64 if largest < 2**31 else object)
    anchors, rows = draw(6), draw(11)
    found = mining.PackedRows(rows, int(anchors.min()), int(anchors.max())).scores(anchors)
    plain = [[sum(int(a) * int(b) for a, b in zip(x, y)) for y in rows] for x in anchors]
    assert found.tolist() == [[max(-mining.LARGEST, min(mining.LARGEST, s)) for s in line] for line in plain]
