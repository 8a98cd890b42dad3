"""Shards of equal row counts that keep linked rows together: balanced label propagation.

Rows start evenly dealt. In each round, every row looks where the rows that share a link
with it are, and wishes to move to the shard that holds most of them. Between two shards as
many rows move one way as the other, plus what still fits, small groups first, so no shard
ever exceeds its share.
Rows without links have no wishes; they fill what the others leave, which makes the
counts exact: no two shards differ by more than one row.

Rows with the same links have the same wishes. They are counted together, per shard, and
only these counts take part in the rounds, so a link that a third of all rows share costs
no more than any other. A group too large for a shard fills several, as far as free rows
leave room. At the end,
rows take the places counted for them. Rows are numbered by the stored file part they lie
in and their place there, so no group is ever numbered in one task.

Only Spark functions are used. Every round is a table in the shared folder.

Odd rows: a row with a null or empty link list, or null links only, is free to go
anywhere; repeated rows are rows of their own; null keys do not matter, as keys are not
read; an empty table gives an empty result; input columns named ``shard`` or ``slot`` are
replaced, and other names cannot clash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorspark.session import run_dir

ROUNDS = 12
#: A moving group is admitted in pieces of at most this share of a shard.
PIECES = 64
#: Wishes of equally large groups are admitted in so many random portions.
PORTIONS = 1024
#: Any prime above the number of shards spreads free rows; the products need decimals.
SPREAD = 2_654_435_761
FREE = 0


def _numbered(rows: DataFrame, group: str, name: str) -> DataFrame:
    """``rows`` numbered from 0 without gaps within ``group``, by file part and place in it."""
    counts = rows.groupBy(F.col(group).alias("_g"), F.col("_part").alias("_p")).agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("_g").orderBy("_p")) - F.col("_n")
    counts = counts.select("_g", "_p", before.alias("_before"))
    inside = F.row_number().over(Window.partitionBy(group, "_part").orderBy("_number")) - 1
    return rows.join(counts, (F.col(group) == F.col("_g")) & (F.col("_part") == F.col("_p"))).withColumn(
        name, F.col("_before") + inside).drop("_g", "_p", "_before")


def _wishes(cells: DataFrame, open_shards: list[int], capacity: int, number: int) -> DataFrame:
    """``cells`` in pieces, each with the shard it wishes for (``to``) and its turn (``turn``)."""
    near = cells.select(F.explode("links").alias("link"), "shard", "n").groupBy("link", "shard").agg(F.sum("n").alias("near"))
    groups = cells.groupBy("group").agg(F.first("links").alias("links"), F.sum("n").alias("size"), F.first("shard").alias("home"))
    # A row that no other one equals in links does not count itself, and only every other one of
    # them has a wish in each round: neighbours that change places at once would never meet.
    alone = F.col("size") == 1
    groups = groups.where(~alone | (F.pmod(F.xxhash64("group", F.lit(number)), F.lit(2)) == 0))
    pull = groups.select("group", "size", "home", F.explode("links").alias("link")).join(near, "link").groupBy("group", "size", "shard").agg(
        F.sum(F.col("near") - F.when(alone & (F.col("shard") == F.col("home")), 1).otherwise(0)).alias("pull"))
    # Among equal shards each group has its own favourite, so that wishes go both ways.
    choice = F.struct("pull", F.xxhash64("group", "shard").alias("favour"), "shard")
    best = pull.groupBy(F.col("group").alias("g"), "size").agg(
        F.max(F.when(F.col("shard").isin(open_shards), choice)).alias("best"),
        F.map_from_entries(F.collect_list(F.struct("shard", "pull"))).alias("pulls"))
    to = F.when(F.col("best.pull") >= F.element_at("pulls", F.col("shard")), F.col("best.shard")).otherwise(F.col("shard"))
    piece = max(1, capacity // PIECES)
    pieces = cells.join(best, F.col("group") == F.col("g"), "left").select(
        "group", "links", "shard", "n", F.coalesce(to, "shard").alias("to"), F.coalesce("size", F.lit(1)).alias("size"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("n") - 1) / piece))).alias("piece"))
    turn = F.floor(F.log2(F.col("size"))) * PORTIONS + F.pmod(F.xxhash64("group", "shard", "piece"), F.lit(PORTIONS))
    return pieces.select("group", "links", "shard", "to", "piece", F.least(F.lit(piece), F.col("n") - F.col("piece") * piece).alias("n"), turn.alias("turn"))


def _quotas(wished: list[tuple[int, int, int, int]], room: list[int]) -> dict[tuple[int, int], int]:
    """Rows that may move from one shard to another: as many as come back, and what still fits.

    ``wished`` has from, to, size class and rows; small classes are served first.
    """
    total: dict[tuple[int, int], int] = {}
    for a, b, _, n in wished:
        total[a, b] = total.get((a, b), 0) + n
    back = {(a, b): min(n, total.get((b, a), 0)) for (a, b), n in total.items()}
    quotas, room = dict(back), list(room)
    for a, b, _, n in sorted(wished, key=lambda w: w[2]):
        free = min(n, back[a, b])
        more = min(n - free, room[b])
        back[a, b] -= free
        quotas[a, b] += more
        room[b] -= more
    return {pair: n for pair, n in quotas.items() if n}


def _granted(wishes: DataFrame, quotas: dict[tuple[int, int], int]) -> DataFrame:
    """``wishes`` with the rows of each that move (``moved``), in the order of their turns.

    Only the turn in which a quota ends is put in order; what comes before it moves whole.
    """
    given = wishes.sparkSession.createDataFrame([(a, b, n) for (a, b), n in quotas.items()], "_from int, _to int, quota long")
    pair = (F.col("shard") == F.col("_from")) & (F.col("to") == F.col("_to"))
    turns = wishes.groupBy("shard", "to", "turn").agg(F.sum("n").alias("n")).join(F.broadcast(given), pair)
    turns = turns.withColumn("before", F.sum("n").over(Window.partitionBy("_from", "_to").orderBy("turn")) - F.col("n"))
    ends = turns.where("before < quota").groupBy("_from", "_to").agg(
        F.max(F.struct("turn", (F.col("quota") - F.col("before")).alias("left"))).alias("end"))
    known = wishes.join(F.broadcast(ends), pair, "left").drop("_from", "_to")
    at_end = known.where(F.col("turn") == F.col("end.turn"))
    before = F.sum("n").over(Window.partitionBy("shard", "to").orderBy("group", "piece")) - F.col("n")
    whole = F.when(F.col("turn") < F.col("end.turn"), F.col("n")).otherwise(F.lit(0))
    return known.where(~F.coalesce(F.col("turn") == F.col("end.turn"), F.lit(False))).withColumn("moved", whole).unionByName(
        at_end.withColumn("moved", F.greatest(F.lit(0), F.least("n", F.col("end.left") - before)))).drop("end")


def _gathered(cells: DataFrame, capacities: list[int], rounds: int, folder: str) -> DataFrame:
    """``cells`` (group, links, shard, n) after label propagation under ``capacities``."""
    spark, shards = cells.sparkSession, range(len(capacities))

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    cells, open_shards = stored(cells, "cells-0"), list(shards)
    for number in range(1, rounds + 1):
        held = dict(cells.groupBy("shard").agg(F.sum("n")).collect())  # one row per shard
        room = [most - held.get(s, 0) for s, most in enumerate(capacities)]
        wishes = stored(_wishes(cells, open_shards, min(capacities), number), f"wishes-{number}")
        # A few dozen size classes per pair of shards at most.
        wished = [tuple(r) for r in wishes.where("`to` != shard").groupBy(
            "shard", "to", F.floor(F.col("turn") / PORTIONS)).agg(F.sum("n")).collect()]
        quotas = _quotas(wished, room)
        # A shard that is full and takes nobody in is left out of the next wishes.
        refused = {w[1] for w in wished} - {b for _, b in quotas}
        still_open = [s for s in shards if s not in refused and (s in open_shards or room[s])]
        if not quotas and still_open == open_shards:
            break
        open_shards = still_open
        if quotas:
            split = F.explode(F.array(F.struct("shard", (F.col("n") - F.col("moved")).alias("n")), F.struct(F.col("to").alias("shard"), F.col("moved").alias("n"))))
            moved = _granted(wishes, quotas).select("group", "links", split.alias("cell"))
            cells = stored(moved.groupBy("group", F.col("cell.shard").alias("shard")).agg(
                F.first("links").alias("links"), F.sum("cell.n").alias("n")).where("n > 0"), f"cells-{number}")
    return cells


def balanced_shards(rows: DataFrame, links: Column, shards: int = 8, rounds: int = ROUNDS) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot``, the row's place in its shard, without gaps.

    ``links`` is an array of longs; rows that share one are linked. All columns of
    ``rows`` travel along, so select the narrow ones first.
    """
    spark, folder = rows.sparkSession, run_dir(rows.sparkSession, "shards")
    own = [c for c in rows.columns if c not in ("shard", "slot")]
    shared = F.array_sort(F.array_distinct(F.filter(F.coalesce(links, F.array().cast("array<bigint>")), lambda x: x.isNotNull())))
    rows.select(F.struct(*[F.col(f"`{c}`") for c in own]).alias("_row"), shared.alias("_links")) \
        .withColumn("_number", F.monotonically_increasing_id()).write.parquet(f"{folder}/rows")
    stored = spark.read.parquet(f"{folder}/rows").withColumns({
        "_part": F.shiftright("_number", 33), "_place": F.col("_number").bitwiseAND((1 << 33) - 1),
        "_group": F.when(F.size("_links") > 0, F.xxhash64("_links").bitwiseOR(1)).otherwise(FREE)})

    # Deal the rows evenly, in the order of the stored parts.
    parts = stored.groupBy(F.col("_part").alias("_p")).agg(F.count("*").alias("n"))
    parts = parts.select("_p", (F.sum("n").over(Window.orderBy("_p")) - F.col("n")).alias("_before"))
    dealt = F.pmod(F.col("_before") + F.col("_place"), F.lit(shards)).cast("int")
    cells = stored.where(F.col("_group") != FREE).join(parts, F.col("_part") == F.col("_p")) \
        .groupBy(F.col("_group").alias("group"), dealt.alias("shard")).agg(F.first("_links").alias("links"), F.count("*").alias("n"))
    common = cells.select(F.explode("links").alias("link"), "group", "n").groupBy("link").agg(F.sum("n").alias("n")).where("n > 1")
    linked = cells.select("group", F.explode("links").alias("link")).join(common, "link", "left_semi").select("group").distinct()
    total = stored.count()
    capacities = [total // shards + (s < total % shards) for s in range(shards)]
    cells = _gathered(cells.join(linked, "group", "left_semi"), capacities, rounds, folder)

    # Linked rows take the places counted for their group, free ones what is left in each shard.
    held = dict(cells.groupBy("shard").agg(F.sum("n")).collect())
    left = [most - held.get(s, 0) for s, most in enumerate(capacities)]
    ranges = F.array(*[F.struct(F.lit(sum(left[:s + 1])).cast("long").alias("upto"), F.lit(s).alias("shard")) for s in range(shards)])
    upto = F.sum("n").over(Window.partitionBy("group").orderBy("shard"))
    places = cells.select("group", F.struct(upto.alias("upto"), "shard").alias("range")).groupBy(F.col("group").alias("g")).agg(
        F.sort_array(F.collect_list("range")).alias("ranges"))
    portions = stored.select("_group", "_part").distinct().join(places, F.col("_group") == F.col("g"), "left").select(
        F.col("_group").alias("_g"), F.col("_part").alias("_p"), F.coalesce("g", F.lit(FREE)).alias("_with"), F.coalesce("ranges", ranges).alias("_ranges"))
    placed = _numbered(stored.join(portions, (F.col("_group") == F.col("_g")) & (F.col("_part") == F.col("_p"))).drop("_g", "_p"), "_with", "_at")
    free = max(1, sum(left))
    spread = F.pmod(F.col("_at").cast("decimal(38,0)") * SPREAD, F.lit(free).cast("decimal(38,0)")).cast("long")
    at = F.when(F.col("_with") == FREE, spread if free % SPREAD else F.col("_at")).otherwise(F.col("_at"))
    placed = placed.withColumn("_at", at)
    placed = placed.withColumn("shard", F.filter("_ranges", lambda r: r["upto"] > F.col("_at"))[0]["shard"])
    return _numbered(placed.select("_row", "_part", "_number", "shard"), "shard", "slot").select("_row.*", "shard", "slot")
