"""Shards of near equal bytes whose texts are alike in their metadata: the leaves of a k-d tree.

The tree is grown on a table of sizes and metadata, a few dozen bytes a text. Each node is cut at
the weighted median of the dimension in which it is widest. Medians come from distributed
histograms that are refined around the median, so no node is gathered anywhere.
"""

from __future__ import annotations

from heapq import heapify, heapreplace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendcast.llm.numbering import numbered
from spendcast.llm.storage import written

# A dimension is a whole number: the value in the upper bits, then 31 bits that tell texts apart.
VALUE_BITS, TIE_BITS = 24, 31
STEP_BITS = 11  # of a dimension, told apart by one histogram
# A median is exact enough once what lies between two candidates is this share of a shard.
CLOSE = 0.002
# Texts whose copies fill more than this share of a shard are placed before the tree grows around them.
HEAVY = 0.1


def _scaled(value: Column, low: float, high: float) -> Column:
    span = (high - low) or 1.0
    return F.round((value - F.lit(low)) / F.lit(span) * F.lit((1 << VALUE_BITS) - 1)).cast("long")


def _medians(rows: DataFrame, nodes: DataFrame, close: float) -> dict[int, int]:
    """For each node, the greatest key of its first part.

    ``nodes`` has node, the dimension to cut and the bytes wanted in the first part; ``rows`` has node,
    size and the dimensions as an array. The driver gets one row per node and step.
    """
    keyed = rows.join(F.broadcast(nodes), "node").select("node", "size", "wanted", F.expr("keys[dimension]").alias("key"))
    cuts, shift = {}, VALUE_BITS + TIE_BITS
    # Per open node: keys below `low` are surely in the first part, and hold `before` bytes.
    open_nodes = [(x["node"], 0, 0) for x in nodes.select("node").collect()]
    while open_nodes:
        step = min(STEP_BITS, shift)
        shift -= step
        ranges = rows.sparkSession.createDataFrame(open_nodes, "node int, low long, before long")
        bins = keyed.join(F.broadcast(ranges), "node") \
            .where(F.col("key").between(F.col("low"), F.col("low") + ((1 << (shift + step)) - 1))) \
            .groupBy("node", "wanted", "low", "before", F.shiftright("key", shift).alias("bin")) \
            .agg(F.sum("size").alias("size"))
        reached = F.col("before") + F.sum("size").over(Window.partitionBy("node").orderBy("bin"))
        found = bins.withColumn("reached", reached).groupBy("node", "wanted").agg(
            F.min(F.when(F.col("reached") >= F.col("wanted"), F.struct("bin", "reached", "size")))
            .alias("x")).collect()
        for node, low, _ in open_nodes:
            cuts[node] = low + (1 << (shift + step)) - 1  # stays if all of it belongs to the first part
        open_nodes = []
        for node, wanted, x in found:
            if x is None:
                continue
            if shift == 0 or x["size"] <= close:
                first = x["reached"] - wanted <= wanted - (x["reached"] - x["size"])
                cuts[node] = ((x["bin"] + 1) << shift) - 1 if first else (x["bin"] << shift) - 1
            else:
                open_nodes.append((node, x["bin"] << shift, x["reached"] - x["size"]))
    return cuts


def placed_copies(groups: list[tuple[int, int, int]], room: list[float]) -> list[tuple[int, int, int]]:
    """(text_crc32, size, shard) for groups of copies (text_crc32, size, bytes), the largest first, each
    in the shard with the most ``room``, which shrinks accordingly."""
    free = [(-x, shard) for shard, x in enumerate(room)]
    heapify(free)
    found = []
    for crc, size, total in sorted(groups, key=lambda x: (-x[2], x)):
        left, shard = free[0]
        heapreplace(free, (left + total, shard))
        room[shard] -= total
        found.append((crc, size, shard))
    return found


def assigned_shards(documents: DataFrame, shards: int | None = None,
                    target_bytes: int | None = None, carried: tuple[str, ...] = ()) -> DataFrame:
    """Assign every text to one of ``shards`` shards, or to as many as ``target_bytes`` asks for.

    A text's size is its UTF-8 bytes plus 1 (null: 1). The dimensions are the size (as a
    logarithm) and the bytes per character, which tells scripts apart. Copies of a text go to the
    same shard. Only copies that fill more than a whole shard are spread, by doc_id.

    Returns one row per row of ``documents``: doc_id, size, text_crc32 (0 for null), shard and the
    columns named in ``carried``. Repeated rows are kept; a null doc_id is allowed. An empty table
    gives no rows. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text) + F.lit(1)
    table = written(documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), size.cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.log2(size).alias("v0"), (size / (F.char_length(text) + 1)).alias("v1"), *carried), "sizes")
    total, *ranges = table.agg(F.sum("size"), F.min("v0"), F.max("v0"), F.min("v1"),
                               F.max("v1")).first()
    shards = shards or max(-(-(total or 0) // target_bytes), 1)
    share = (total or 0) / shards
    heavy = [tuple(x) for x in table.groupBy("text_crc32", "size")
             .agg(F.sum("size").alias("bytes"), F.count("*").alias("copies"))
             .where((F.col("bytes") > share * HEAVY) & (F.col("copies") > 1))
             .select("text_crc32", "size", "bytes").collect()]  # ten for each shard at most
    room, spark = [share] * shards, documents.sparkSession
    placed = placed_copies([x for x in heavy if x[2] <= share], room)
    known = spark.createDataFrame(placed + [(crc, size, -1) for crc, size, total in heavy
                                            if total > share],
                                  "text_crc32 long, size long, placed int")
    tie = F.when(F.col("placed") == -1, F.xxhash64("doc_id")).otherwise(F.xxhash64("text_crc32"))
    keys = [(F.shiftleft(_scaled(F.col(f"v{k}"), *(ranges[2 * k:2 * k + 2] if total else (0, 1))),
                         TIE_BITS) + F.shiftrightunsigned(tie, 64 - TIE_BITS)).alias(f"d{k}")
            for k in range(2)]
    columns = ["doc_id", "size", "text_crc32", *carried]
    table = written(table.join(F.broadcast(known), ["text_crc32", "size"], "left")
                    .select(*columns, "placed", F.array(*keys).alias("keys"), F.lit(0).alias("node")),
                    "dimensions")
    rows = table.where("placed is null or placed < 0").select(*columns, "keys", "node")

    # Nodes by the first shard they hold, with how many; each cut gives the later ones to a new node.
    # Tables of nodes have a row per shard at most, so they are broadcast.
    held = {0: shards}
    while total and max(held.values()) > 1:
        widths = rows.groupBy("node").agg(F.sum("size").alias("size"), *(
            (F.max(F.col("keys")[k]) - F.min(F.col("keys")[k])).alias(f"w{k}") for k in range(2)))
        nodes = []
        for x in widths.collect():
            at, count = x["node"], held[x["node"]]
            if count > 1:
                free = [max(y, 0.0) for y in room[at:at + count]]
                part = sum(free[:count // 2]) / sum(free) if sum(free) else 0.5
                nodes.append((at, max(range(2), key=lambda k: x[f"w{k}"]), x["size"] * part))
        if nodes:
            cuts = _medians(rows, spark.createDataFrame(nodes, "node int, dimension int, wanted double"),
                            share * CLOSE)
            cut = spark.createDataFrame([(at, dimension, cuts[at], at + held[at] // 2)
                                         for at, dimension, _ in nodes],
                                        "node int, dimension int, cut long, later int")
            later = F.expr("keys[dimension] > cut")
            rows = written(rows.join(F.broadcast(cut), "node", "left").select(
                *columns, "keys", F.when(later, F.col("later")).otherwise(F.col("node")).alias("node")),
                "nodes")
        split = {}
        for at, count in held.items():
            first = count // 2 if count > 1 else count
            split[at] = first
            if count > first:
                split[at + first] = count - first
        held = split
    order = ["doc_id", "size", "text_crc32", "shard", *carried]
    return rows.withColumnRenamed("node", "shard").select(order).unionAll(
        table.where("placed >= 0").withColumnRenamed("placed", "shard").select(order))


def kd_shards(documents: DataFrame, shards: int | None = None,
              target_bytes: int | None = None) -> DataFrame:
    """``assigned_shards`` with slot, the row's place in its shard, without gaps from 0."""
    order = [F.col("doc_id"), F.col("text_crc32")]
    return numbered(assigned_shards(documents, shards, target_bytes), "shard", order, "slot") \
        .select("doc_id", "size", "text_crc32", "shard", "slot")
