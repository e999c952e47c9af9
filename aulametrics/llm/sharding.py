"""Shards from a consistent-hash ring with bounded loads.

Every shard has ``replicas`` virtual nodes on a ring of ``RING`` places. A
document's hash gives its place, and the next virtual node clockwise owns it.
A shard takes documents until it is full; those that find it full go on
clockwise to the next shard with room. Loads are bounded by construction, and
another shard only moves the documents near its own nodes and the overflow.

Documents are counted per place, so the walk around the ring handles one number
per virtual node. Where a node's documents are divided among shards, they are
divided by their rank on the ring, which built-in window functions give.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aulametrics.session import settle

RING = 1 << 16


def ring_nodes(spark: SparkSession, shards: int, replicas: int) -> DataFrame:
    """(``node``, ``shard``, ``place``) of the virtual nodes, numbered clockwise."""
    shard = F.floor(F.col("id") / replicas)
    nodes = spark.range(shards * replicas).select(
        shard.alias("shard"), F.pmod(F.xxhash64(F.lit("node"), shard, F.col("id") % replicas), F.lit(RING)).alias("place"))
    return nodes.select((F.row_number().over(Window.orderBy("place", "shard")) - 1).alias("node"), "shard", "place")


def place_owners(nodes: DataFrame) -> DataFrame:
    """(``place``, ``node``) for every place of the ring: the next node clockwise, past the end the first."""
    before = F.lag("place", 1, -1).over(Window.orderBy("node"))
    spans = nodes.select("node", "place", before.alias("before"))
    own = spans.where("place > before").select("node", F.explode(F.sequence(F.col("before") + 1, "place")).alias("place"))
    last = nodes.agg(F.max("place").alias("last")).where(f"last < {RING - 1}")
    return own.unionByName(last.select(F.lit(0).alias("node"), F.explode(F.sequence(F.col("last") + 1, F.lit(RING - 1))).alias("place")))


def route(counts: list[int], owners: list[int], room: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Walk clockwise and fill shards up to their room.

    ``counts`` and ``owners`` are by virtual node. Returns (node, first rank,
    end rank, shard, first slot) for each run of a node's documents that one
    shard takes. A node's own documents come before those passed on to it.
    """
    room, filled, taken, waiting = list(room), [0] * len(room), [], deque()
    own = True
    while own or waiting:
        for node, shard in enumerate(owners):
            if own and counts[node]:
                waiting.appendleft((node, 0, counts[node]))
            while waiting and room[shard]:
                source, first, end = waiting.popleft()
                n = min(end - first, room[shard])
                taken.append((source, first, first + n, shard, filled[shard]))
                filled[shard] += n
                room[shard] -= n
                if first + n < end:
                    waiting.appendleft((source, first + n, end))
        own = False
    return taken


def room_for(rows: int, shards: int, slack: float) -> list[int]:
    """Rows that each shard may take. Without slack they add up to all rows."""
    if slack:
        return [int(-(-rows * (1 + slack) // shards))] * shards
    return [rows // shards + (k < rows % shards) for k in range(shards)]


def assign_shards(docs: DataFrame, shards: int = 16, replicas: int = 64, slack: float = 0.0) -> DataFrame:
    """The ``shard`` of every document and its ``slot`` there, counted from 0.

    No shard holds more than ``1 + slack`` times the mean number of rows;
    without slack, counts are at most one apart. Also returns ``doc_id``,
    ``size`` (UTF-8 bytes of the text and one more) and ``text_crc32``. A null
    text counts as empty. Rows equal in id and text share a place on the ring
    but are counted, ranked and placed one by one.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    position = F.xxhash64(F.col("doc_id").cast("string"), F.lit("/"), text)
    same = ["place", "position", "doc_id", "size", "text_crc32"]
    keys = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        position.alias("position"), F.shiftrightunsigned(position, 48).alias("place"))
    keys = settle(keys.groupBy(same).agg(F.count("*").alias("n")), "shard-keys")

    nodes = settle(ring_nodes(spark, shards, replicas), "shard-ring")
    clockwise = Window.partitionBy("node").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    places = settle(
        keys.groupBy("place").agg(F.sum("n").alias("n")).join(F.broadcast(place_owners(nodes)), "place")
        .select("place", "node", "n", F.coalesce(F.sum("n").over(clockwise), F.lit(0)).alias("before")), "shard-places")
    counted = dict(places.groupBy("node").agg(F.sum("n")).collect())
    owners = [shard for shard, in nodes.orderBy("node").select("shard").collect()]
    runs = route([counted.get(k, 0) for k in range(len(owners))], owners, room_for(sum(counted.values()), shards, slack))
    runs = spark.createDataFrame(runs, "node int, first long, end long, shard int, first_slot long")

    ranked = keys.withColumn("within", F.sum("n").over(Window.partitionBy("place").orderBy(*same[1:])) - F.col("n"))
    one_by_one = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)).alias("k")
    rank = F.col("before") + F.col("within") + F.col("k")
    return (
        ranked.select("place", "doc_id", "size", "text_crc32", "within", one_by_one)
        .join(F.broadcast(places.drop("n")), "place")  # at most RING rows
        .withColumn("rank", rank)
        .join(F.broadcast(runs), "node")  # a few runs per virtual node
        .where("rank >= first and rank < end")
        .select("doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("rank") - F.col("first")).alias("slot"))
    )
