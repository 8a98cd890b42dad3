"""Connected components of an edge table, without bringing edges to one place."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for each node of ``edges`` (a, b).

    Each round links every node to the smallest neighbour it knows of: first its
    larger neighbours, then its smaller ones. The edges become stars within a number
    of rounds that grows with the logarithm of the longest path; edges that are stars
    from the start need none. Each round is a table in ``folder``, so a lost executor
    never costs more than one round.
    """
    spark = edges.sparkSession

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def ordered(a, b):
        return [F.greatest(a, b).alias("a"), F.least(a, b).alias("b")]

    def are_stars(table: DataFrame) -> bool:
        """Whether every node has one smaller neighbour, which has none, or larger neighbours only."""
        ends = table.select(F.col("a").alias("node"), F.lit(1).alias("smaller"), F.lit(0).alias("larger")).union(
            table.select("b", F.lit(0), F.lit(1)))
        ends = ends.groupBy("node").agg(F.sum("smaller").alias("smaller"), F.max("larger").alias("larger"))
        return ends.where("smaller > 1 or (smaller > 0 and larger > 0)").count() == 0

    now, number = stored(edges.where("a != b").select(*ordered(F.col("a"), F.col("b"))).distinct(), "edges-0"), 0
    while not are_stars(now):
        number += 1
        both = now.union(now.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("k"), F.least("a", "m").alias("m"))
        large = both.where("b > a").join(smallest, F.col("a") == F.col("k")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = stored(large.distinct(), f"large-{number}")
        smallest = large.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "k")
        small = large.join(smallest, F.col("a") == F.col("k")).select(*ordered(F.col("b"), F.col("m"))) \
            .union(smallest.select("k", "m"))
        now = stored(small.where("a != b").distinct(), f"edges-{number}")
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


#: How many edges a task holds before it thins them out.
HELD_EDGES = 1_000_000


def smallest_linked(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nodes of the edges (a, b), the smallest node that each is linked with, and where in ``a`` then ``b`` each occurs."""
    nodes, place, ends = np.unique(np.concatenate([a, b]), return_index=True, return_inverse=True)
    x, y = ends[:len(a)], ends[len(a):]
    low = np.arange(len(nodes))
    while len(x):
        x, y = low[x], low[y]
        apart = x != y
        x, y = x[apart], y[apart]
        np.minimum.at(low, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(low, low[low]):
            low = low[low]
    return nodes, nodes[low], place


def _thinned(held: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    """Fewer edges that link the same nodes: one per node within blocks, and one per node between them."""
    table = pa.Table.from_batches(held)
    between = pc.is_null(table["block"])
    parts = []
    for edges in (table.filter(between), table.filter(pc.invert(between))):
        nodes, smallest, place = smallest_linked(edges["a"].to_numpy(), edges["b"].to_numpy())
        more = nodes != smallest
        block = edges["block"].combine_chunks().take(pa.array(place[more] % max(len(edges), 1)))
        parts.append(pa.table([block, pa.array(nodes[more]), pa.array(smallest[more])], schema=table.schema))
    return pa.concat_tables(parts).combine_chunks().to_batches()


def _thin_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= HELD_EDGES:
            held = _thinned(held)
            rows = sum(map(len, held))
            if rows > HELD_EDGES // 2:
                yield from held
                held, rows = [], 0
    if held:
        yield from _thinned(held)


def _join_block(edges: pa.Table) -> pa.Table:
    nodes, smallest, _ = smallest_linked(edges["a"].to_numpy(), edges["b"].to_numpy())
    return pa.table({"node": nodes, "root": smallest})


def components_by_block(edges: DataFrame, folder: str) -> DataFrame:
    """``connected_components`` of many edges (block, a, b), most of which lie within small blocks of nodes.

    ``block`` is null for an edge between two blocks. Tasks thin out their edges as they
    find them, so what is stored grows with the nodes and not with the edges. Then each
    block is joined by itself, and only edges between blocks need rounds over all."""
    spark = edges.sparkSession

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    thin = stored(edges.mapInArrow(_thin_out, "block long, a long, b long"), "links")
    blocks = stored(thin.where("block is not null").groupBy("block").applyInArrow(_join_block, "node long, root long"), "blocks")
    between = thin.where("block is null").select("a", "b")
    for end in ("a", "b"):
        roots = blocks.select(F.col("node").alias("_node"), F.col("root").alias("_root"))
        between = between.join(roots, F.col(end) == F.col("_node"), "left").withColumn(end, F.coalesce("_root", end)).drop("_node", "_root")
    joined = connected_components(between, f"{folder}/between").withColumnRenamed("node", "_node")
    # A node without a match is one that has edges to other blocks only.
    return blocks.join(joined, F.col("root") == F.col("_node"), "full").select(
        F.coalesce("node", "_node").alias("node"), F.coalesce("component", "root").alias("component"))
