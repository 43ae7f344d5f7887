"""The prefix tree of all conversations: which openings they share, and how much text that saves.

Conversations become rows of turn ids. Distinct rows are dealt out in ranges of their order, so each
shard holds a stretch of the tree. A shard pads its rows to a matrix, some columns at a time, sorts
it and marks where a row first differs from the one before: there the nodes of each depth begin.
Sums over the rows between two such marks describe the nodes. Only nodes on the edge of a shard
reach into the next one; their parts are added up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendcast.llm.storage import written
from spendcast.llm.word_hashes import mix

SHARD_TURNS = 500_000
MATRIX_COLUMNS = 32
PAD = np.iinfo(np.int64).min  # below every turn id
NO_MEMBER = np.iinfo(np.int64).max

NODE_SCHEMA = """open boolean, key long, parent_key long, conv_id long, depth long,
    parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long,
    ends_sha256 string"""


def conversation_turns(messages: DataFrame) -> DataFrame:
    """(conv_id, turns) of a table with conv_id, turn, role and text, one row per message.

    Turns are structs of role and text in order of ``turn``, null first, then role and text. A null
    role or text becomes empty. A conversation has to fit into a row.
    """
    turn = F.struct("turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    return messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns")) \
        .select("conv_id", F.transform("turns", lambda x: F.struct(
            x["role"].alias("role"), x["text"].alias("text"))).alias("turns"))


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted (key, conv_id) rows, the ids of each key in a batch, joined by commas."""
    for batch in batches:
        keys, ids = (batch.column(k).to_numpy() for k in range(2))
        if not len(keys):
            continue
        firsts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        ends = np.append(firsts[1:], len(keys))
        text = ids.astype(str)
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys[firsts]), pa.array(ids[firsts]), pa.array(ends - firsts),
             pa.array([",".join(text[a:b]) for a, b in zip(firsts, ends)])],
            ["key", "conv_id", "n_convs", "ids"])


def _hashed_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted parts made by ``_joined_ids``, the hash of each key's whole list."""
    last, digest = None, None
    for batch in batches:
        done = []
        for x in batch.to_pylist():
            ids = x.pop("ids")
            if last and last["key"] == x["key"]:
                digest.update(f",{ids}".encode())
                last["n_convs"] += x["n_convs"]
            else:
                done += [last | {"ends_sha256": digest.hexdigest()}] if last else []
                last, digest = x, hashlib.sha256(ids.encode())
        if done:
            yield pa.RecordBatch.from_pylist(done)
    if last:
        yield pa.RecordBatch.from_pylist([last | {"ends_sha256": digest.hexdigest()}])


def _members(rows: DataFrame) -> DataFrame:
    """(key, conv_id, n_convs, ends_sha256) of each distinct conversation: its smallest conv_id, and
    the hash of all its ids in order.

    Ids are sorted and joined in ranges, so that the ids of a very common conversation reach the task
    that hashes them as a few long strings.
    """
    parts = rows.select("key", "conv_id").repartitionByRange("key", "conv_id") \
        .sortWithinPartitions("key", "conv_id") \
        .mapInArrow(_joined_ids, "key long, conv_id long, n_convs long, ids string")
    return parts.repartition("key").sortWithinPartitions("key", "conv_id") \
        .mapInArrow(_hashed_ids, "key long, conv_id long, n_convs long, ends_sha256 string")


class _Rows:
    """The distinct conversations of a shard, and the last one of the shard before (no members)."""

    def __init__(self, table: pa.Table):
        def column(name):
            return table.column(name).combine_chunks()

        self.ids = column("sequence").flatten().to_numpy(zero_copy_only=False)
        self.sizes = column("sizes").flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        self.lengths = pc.list_value_length(column("sequence")).to_numpy().astype(np.int64)
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.counts = column("n_convs").to_numpy()
        self.least = np.where(self.counts > 0, column("conv_id").to_numpy(), NO_MEMBER)
        self.digests = column("ends_sha256")

    def matrix(self, rows: np.ndarray, column: int) -> np.ndarray:
        """Turn ids of the rows from ``column`` on, padded where a row ends."""
        columns = column + np.arange(MATRIX_COLUMNS)
        inside = columns < self.lengths[rows, None]
        found = np.full(inside.shape, PAD)
        found[inside] = self.ids[(self.begins[rows, None] + columns)[inside]]
        return found


def _levels(rows: _Rows) -> list[dict[str, np.ndarray]]:
    """The shard's nodes by depth: parent, members, size of the last text, and so on."""
    order = np.arange(len(rows.lengths))
    starts = np.zeros(1, dtype=np.int64)
    node_of = np.zeros(len(order), dtype=np.int64)
    levels = [{"parent": starts, "bytes": starts, "key": np.ones(1, dtype=np.uint64),
               "edge": np.ones(1, dtype=bool)}]
    while True:
        depth, level = len(levels) - 1, levels[-1]
        level["n_convs"] = np.add.reduceat(rows.counts[order], starts)
        level["conv_id"] = np.minimum.reduceat(rows.least[order], starts)
        level["before"] = np.logical_or.reduceat(rows.counts[order] == 0, starts)
        # Shorter rows come first, so a conversation that ends at a node is its first row.
        ended = np.flatnonzero(rows.lengths[order] == depth)
        level["end"] = np.full(len(starts), -1)
        level["ended_before"] = np.zeros(len(starts), dtype=bool)
        for_before = rows.counts[order[ended]] == 0
        level["end"][node_of[order[ended[~for_before]]]] = order[ended[~for_before]]
        level["ended_before"][node_of[order[ended[for_before]]]] = True
        if len(ended) == len(order):
            return levels
        if depth % MATRIX_COLUMNS == 0:
            order = order[rows.lengths[order] > depth]
            ids, parent = rows.matrix(order, depth), node_of[order]
            sorted_ = np.lexsort((*ids.T[::-1], parent))
            order, ids, parent = order[sorted_], ids[sorted_], parent[sorted_]
            changes = np.ones(ids.shape, dtype=bool)
            changes[1:] = ids[1:] != ids[:-1]
            changes[1:, 0] |= parent[1:] != parent[:-1]
            np.logical_or.accumulate(changes, axis=1, out=changes)
        else:
            going = rows.lengths[order] > depth
            order, changes = order[going], changes[going]
        marks = changes[:, depth % MATRIX_COLUMNS]
        starts = np.flatnonzero(marks)
        first = order[starts]
        parent, at = node_of[first], rows.begins[first] + depth
        node_of[order] = np.cumsum(marks) - 1
        edge = np.zeros(len(starts), dtype=bool)
        edge[-1] = level["edge"][parent[-1]] and parent[-1] == len(level["parent"]) - 1
        levels.append({"parent": parent, "bytes": rows.sizes[at], "edge": edge,
                       "key": mix(level["key"][parent] * np.uint64(3) + rows.ids[at].view(np.uint64))})


def shard_nodes(table: pa.Table) -> pa.Table:
    """Nodes of one shard. Those that other shards may hold as well are ``open``; adding up their
    counts over all shards gives the whole node's."""
    rows = _Rows(table)
    levels = _levels(rows)
    found, below = [], None
    for depth in range(len(levels) - 1, -1, -1):
        level = levels[depth]
        count = len(level["parent"])
        own = level["n_convs"] > 0
        shared = own & level["before"]
        # The shard before counted a node that it shares once already.
        saved = np.where(own, (level["n_convs"] - ~shared) * level["bytes"], 0)
        children, leaves, branches = (np.zeros(count, dtype=np.int64) for _ in range(3))
        if below is not None:
            np.add.at(children, below["parent"], below["new"])
            np.add.at(branches, below["parent"], below["own"])
            np.add.at(leaves, below["parent"], below["leaves"])
            np.add.at(saved, below["parent"], below["saved"])
        leaves += own & (branches == 0)
        leaves -= shared & level["ended_before"]  # it was a leaf there
        level["open"] = shared | level["edge"]
        below = {"parent": level["parent"], "new": own & ~shared, "own": own, "leaves": leaves,
                 "saved": saved}
        level |= {"own": own, "n_children": children, "n_leaves": leaves, "saved_tokens": saved}
    for depth, level in enumerate(levels):
        above, parent, own = levels[max(depth - 1, 0)], level["parent"], level["own"]
        inside = ~above["open"][parent] if depth else np.zeros(1, dtype=bool)
        on_edge = above["open"][parent] if depth else np.zeros(1, dtype=bool)
        columns = [
            pa.array(level["open"]), pa.array(level["key"].view(np.int64)),
            pa.array(above["key"].view(np.int64)[parent], mask=~on_edge), pa.array(level["conv_id"]),
            pa.array(np.full(len(parent), depth)),
            pa.array(above["conv_id"][parent], mask=~inside),
            *(pa.array(level[x]) for x in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
            rows.digests.take(pa.array(level["end"], mask=level["end"] < 0))]
        found.append(pa.table(columns, names=[x.split()[0] for x in NODE_SCHEMA.split(",")])
                     .filter(pa.array(own)))
    return pa.concat_tables(found)


def conversation_trie(conversations: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for each distinct beginning of a conversation, from the empty one on.

    ``conversations`` has conv_id and turns (see ``conversation_turns``), a row per conversation. Null
    turns are none, a null role or text is empty, and repeated rows count as conversations of their
    own. Other columns are ignored. An empty table gives no rows. Turns are told apart by 64-bit
    hashes.

    Returns conv_id (smallest of the conversations that begin so), depth (turns), parent_conv_id (that
    of the node one turn shorter; null for the root), n_convs, n_children, n_leaves (nodes below, or
    the node itself, without children), saved_tokens (UTF-8 bytes of text that need no second copy
    here and below) and ends_sha256 (of the comma-joined ids, in order, that end here).
    """
    turns = F.coalesce("turns", F.array().cast("array<struct<role:string,text:string>>"))
    role, text = (lambda x, c=c: F.coalesce(x[c], F.lit("")) for c in ("role", "text"))
    rows = written(conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.transform(turns, lambda x: F.greatest(F.xxhash64(role(x), text(x)), F.lit(int(PAD) + 1)))
        .alias("sequence"),
        F.transform(turns, lambda x: F.octet_length(text(x))).alias("sizes"))
        .withColumn("key", F.xxhash64("sequence")), "conversations")
    distinct = written(rows.select("key", "sequence", "sizes").dropDuplicates(["key"])
                       .join(_members(rows), "key"), "conversations")
    shards = 1 + (distinct.agg(F.sum(F.size("sequence") + 1)).first()[0] or 0) // shard_turns
    shared = written(distinct.repartitionByRange(shards, "sequence")
                     .withColumn("shard", F.spark_partition_id()), "conversations")
    # A row per shard: its last conversation also goes to the next one.
    last = shared.groupBy("shard").agg(F.max(F.struct("sequence", "sizes")).alias("last"))
    before = last.select(F.lead("shard").over(Window.orderBy("shard")).alias("shard"), "last.*") \
        .where("shard is not null") \
        .select("shard", "sequence", "sizes", F.lit(0).cast("long").alias("n_convs"),
                F.lit(0).cast("long").alias("conv_id"), F.lit(None).cast("string").alias("ends_sha256"))
    nodes = written(shared.select(before.columns).unionAll(before).groupBy("shard")
                    .applyInArrow(shard_nodes, NODE_SCHEMA), "nodes")

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    edges = nodes.where("open").groupBy("key", "depth").agg(
        F.max("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"),
        F.lit(None).cast("long").alias("parent_conv_id"), *sums,
        F.max("ends_sha256").alias("ends_sha256"))
    whole = nodes.where("not open").select(edges.columns).unionAll(edges)
    parents = edges.select(F.col("key").alias("parent_key"), (F.col("depth") + 1).alias("depth"),
                           F.col("conv_id").alias("edge_id"))
    attached = whole.where("parent_key is not null").join(parents, ["parent_key", "depth"]) \
        .withColumn("parent_conv_id", F.col("edge_id"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
               "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256")]
    return whole.where("parent_key is null").select(columns).unionAll(attached.select(columns))
