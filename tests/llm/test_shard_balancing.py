"""Shards of equal counts that keep linked rows together, on small made-up rows."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tremorspark.llm.shard_balancing import balanced_shards

SCHEMA = "doc_id long, links array<long>, shard string, _part int"


def _shards(spark, rows, **options):
    table = spark.createDataFrame([(k, l, "clash", k) for k, l in rows], SCHEMA).repartition(5)
    found = balanced_shards(table, F.col("links"), **options).collect()
    assert sorted((r["doc_id"], r["_part"]) for r in found if r["doc_id"] is not None) == sorted((k, k) for k, _ in rows if k is not None)
    slots = defaultdict(list)
    for r in found:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return found, [len(slots[s]) for s in range(options.get("shards", 8))]


def test_groups_stay_together_and_counts_are_equal(spark):
    rows = [(i, [i % 40]) for i in range(200)] + [(i, None if i % 2 else [i]) for i in range(200, 523)] + [(None, [None]), (7, [7]), (7, [7])]
    found, sizes = _shards(spark, rows)
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    where = defaultdict(set)
    for r in found:
        for link in r["links"] or []:
            where[link].add(r["shard"])
    assert all(len(shards) == 1 for link, shards in where.items() if link is not None)


def test_a_group_larger_than_a_shard_fills_shards(spark):
    rows = [(i, [0]) for i in range(400)] + [(i, [i % 25 + 1]) for i in range(400, 600)] + [(i, [i]) for i in range(600, 800)]
    found, sizes = _shards(spark, rows)
    assert sizes == [100] * 8
    large = Counter(r["shard"] for r in found if r["links"] == [0])
    assert len(large) <= 6 and max(large.values()) > 50
    assert all(len({r["shard"] for r in found if r["links"] == [g]}) == 1 for g in range(1, 26))


def test_full_shards_exchange_rows(spark):
    found, sizes = _shards(spark, [(i, [i // 10]) for i in range(800)])
    assert sizes == [100] * 8
    parts = Counter((r["links"][0], r["shard"]) for r in found)
    together = sum(n * (n - 1) for n in parts.values()) / (80 * 10 * 9)
    assert together > 0.4  # dealt evenly, 1 in 30 pairs is


def test_rows_with_several_links_follow_their_neighbours(spark):
    # Chains of rows: each shares one link with the next, so cuts are links whose rows lie apart.
    rows = [(10 * c + i, [100 * c + i, 100 * c + i + 1]) for c in range(30) for i in range(10)]
    found, sizes = _shards(spark, rows, shards=3)
    assert sizes == [100] * 3
    shard = {r["doc_id"]: r["shard"] for r in found}
    cuts = sum(shard[10 * c + i] != shard[10 * c + i + 1] for c in range(30) for i in range(9))
    assert cuts < 270 * 2 / 3 / 2  # dealt at random, two thirds of the links are cut


@pytest.mark.parametrize("rows", [[], [(1, [1])], [(1, None), (1, None), (2, [3]), (3, [3])]])
def test_few_rows(spark, rows):
    found, sizes = _shards(spark, rows)
    assert len(found) == len(rows) and (not rows or max(sizes) <= 1)
