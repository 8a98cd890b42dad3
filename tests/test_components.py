"""Connected components against a plain search."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from tremorspark.operators import components
from tremorspark.operators.components import components_by_block, connected_components


def _plain(edges):
    smallest = {n: n for e in edges for n in e}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(smallest[a], smallest[b])
            changed |= smallest[a] != low or smallest[b] != low
            smallest[a] = smallest[b] = low
    return smallest


_RANDOM = random.Random(5)


@pytest.mark.parametrize("edges", [
    [(2, 1), (3, 1), (9, 7)],  # stars from the start
    [(i, i + 1) for i in range(40)],  # a path
    [(5, 5), (5, -3), (5, -3), (-3, 5)],  # a loop, repeats and both directions
    [(_RANDOM.randrange(60), _RANDOM.randrange(60)) for _ in range(45)],
], ids=["stars", "path", "repeats", "random"])
def test_components_are_those_of_a_plain_search(spark, tmp_path, edges):
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), str(tmp_path)).collect()
    plain = _plain(edges)
    assert len(found) == len({r["node"] for r in found})
    assert {r["node"]: r["component"] for r in found} == {n: plain[n] for e in edges if e[0] != e[1] for n in e}


@pytest.mark.parametrize("span", [7, 1000])
def test_components_by_block_are_those_of_a_plain_search(spark, tmp_path, span):
    edges = [(_RANDOM.randrange(400), _RANDOM.randrange(400)) for _ in range(150)] + [(i, i + 1) for i in range(500, 540)]
    edges = [e for e in edges if e[0] != e[1]]
    rows = [(a // span if a // span == b // span else None, a, b) for a, b in edges]
    found = components_by_block(spark.createDataFrame(rows, "block long, a long, b long"), str(tmp_path)).collect()
    assert len(found) == len({r["node"] for r in found})
    assert {r["node"]: r["component"] for r in found} == _plain(edges)


def test_full_tasks_pass_on_edges_that_link_the_same_nodes(monkeypatch):
    monkeypatch.setattr(components, "HELD_EDGES", 20)
    edges = [(_RANDOM.randrange(60), _RANDOM.randrange(60)) for _ in range(300)]
    schema = pa.schema([("block", pa.int64()), ("a", pa.int64()), ("b", pa.int64())])
    batches = [pa.RecordBatch.from_pylist([{"block": None if (a + b) % 3 else 1, "a": a, "b": b} for a, b in edges[i:i + 7]], schema)
               for i in range(0, 300, 7)]
    thin = [r for batch in components._thin_out(iter(batches)) for r in batch.to_pylist()]
    assert len(thin) < 300
    for block in (None, 1):
        kept = _plain([(r["a"], r["b"]) for r in thin if r["block"] == block])
        given = _plain([(a, b) for a, b in edges if (None if (a + b) % 3 else 1) == block])
        assert {n: kept.get(n, n) for n in given} == given
