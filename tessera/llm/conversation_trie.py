"""Prefix trie of conversations: how much text they share from their first turn on.

Every distinct sequence of first turns is a node, named by a digest of those turns. Nodes
are counted over all conversations; then the figures of each subtree are summed up in
shards. A shard holds whole paths from a part of the conversations, numbers their distinct
nodes by a minimal perfect hash, and adds up flat arrays from the deepest turn to the
first. A node that several shards meet gets its sum from all of them, and each node's own
figures enter in one shard only, so an opening that most conversations share is no burden.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import cut_lineage

ROWS_PER_SHARD = 250_000
TURNS_PER_SEGMENT = 4096
DIGEST_BYTES = 16
_PREFIX = "conv_id bigint, depth int, node binary, parent binary, n_bytes bigint, ends boolean"


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per conversation and prefix, from turns in order behind one row that opens each
    conversation. Whether a prefix is the whole conversation shows at the next row."""
    names = ["conv_id", "depth", "node", "parent", "n_bytes", "ends"]
    kinds = (pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.int64(), pa.bool_())
    held: tuple | None = None

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    for batch in batches:
        rows = []
        for conv_id, opens, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if held:
                rows.append((*held, opens))
            if opens:
                running = hashlib.blake2b(digest_size=DIGEST_BYTES)
                depth, parent, size = 0, None, 0
            else:
                said = [(value or "").encode() for value in (role, text)]
                for part in said:
                    running.update(b"%d:%b" % (len(part), part))
                depth, parent, size = depth + 1, node, len(said[1])
            node = running.digest()
            held = (conv_id, depth, node, parent, size)
        yield batch_of(rows)
    if held:
        yield batch_of([(*held, True)])


def conversation_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, depth, node, parent, n_bytes, ends) for each conversation and number of first
    turns, 0 included; ``n_bytes`` is the size of the last of them."""
    opening = turns.select("conv_id") if conversations is None else conversations.select("conv_id").union(
        turns.select("conv_id"))
    rows = opening.distinct().select("conv_id", F.lit(True).alias("opens")).unionByName(
        turns.select("conv_id", F.lit(False).alias("opens"), "turn", "role", "text"), allowMissingColumns=True
    )
    in_order = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("opens"), "turn", "role", "text")
    return in_order.select("conv_id", "opens", "role", "text").mapInArrow(_prefixes, _PREFIX)


class NodeTable:
    """A slot from 0 on, without gaps, for each of a set of distinct digests.

    At every level the digests that are alone in their place get a slot; the others go on to
    the next level, with another hash. A slot keeps its digest, so a foreign one is told."""

    def __init__(self, digests: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.digests = np.empty_like(digests)
        given = 0
        while len(digests):
            size = 2 * len(digests)
            place = self._place(digests, len(self.levels), size)
            alone = np.bincount(place, minlength=size) == 1
            slots = np.cumsum(alone) - 1 + given
            settled = alone[place]
            self.digests[slots[place[settled]]] = digests[settled]
            self.levels.append((alone, slots))
            given += int(settled.sum())
            digests = digests[~settled]

    @staticmethod
    def _place(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (digests[:, 0] ^ np.uint64(level)) * np.uint64(0x9E3779B97F4A7C15) + digests[:, 1]
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)

    def find(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest, -1 for one that is not in the table."""
        found = np.full(len(digests), -1, np.int64)
        open_ = np.arange(len(digests))
        for level, (alone, slots) in enumerate(self.levels):
            place = self._place(digests[open_], level, len(alone))
            settled = alone[place]
            found[open_[settled]] = slots[place[settled]]
            open_ = open_[~settled]
        same = (self.digests[found] == digests).all(axis=1) if len(self.digests) else False
        return np.where(same, found, -1)


def _digests(column: pa.ChunkedArray) -> np.ndarray:
    """Digests as pairs of numbers; a null one, the root's parent, as two zeros."""
    blank = pa.scalar(bytes(DIGEST_BYTES), pa.binary())
    joined = b"".join(column.fill_null(blank).to_pylist())
    return np.frombuffer(joined, np.uint64).reshape(-1, 2)


def _subtree_sums(paths: pa.Table) -> pa.Table:
    """Sums of ``leaves`` and ``saved`` over each node's subtree, as far as this shard goes."""
    digests = _digests(paths["node"])
    order = np.lexsort(digests.T)
    new = np.ones(len(order), bool)
    new[1:] = (digests[order[1:]] != digests[order[:-1]]).any(axis=1)
    first = order[new]
    table = NodeTable(digests[first])
    slot = table.find(digests)
    sums = np.zeros((len(first), 2), np.int64)
    np.add.at(sums, slot, np.column_stack([paths["leaves"].to_numpy(), paths["saved"].to_numpy()]))
    parent, depth = np.empty(len(first), np.int64), np.empty(len(first), np.int64)
    parent[slot[first]] = table.find(_digests(paths["parent"])[first])
    depth[slot[first]] = paths["depth"].to_numpy()[first]
    by_depth = np.argsort(-depth, kind="stable")
    for level in np.split(by_depth, np.flatnonzero(np.diff(depth[by_depth])) + 1):
        inner = level[parent[level] >= 0]
        np.add.at(sums, parent[inner], sums[inner])
    raw = table.digests.tobytes()
    names = [raw[i:i + DIGEST_BYTES] for i in range(0, len(raw), DIGEST_BYTES)]
    return pa.table({"node": pa.array(names, pa.binary()), "leaves": sums[:, 0], "saved": sums[:, 1]})


def _sums_by_node(paths: DataFrame) -> DataFrame:
    """(node, leaves, saved) over whole subtrees, for all nodes of ``paths``.

    Very long conversations are taken in segments, the deepest first; what a segment sums up
    enters the one above it at the node it hangs on. Most tables have a single segment."""
    segment = F.floor(F.greatest(F.col("depth") - 1, F.lit(0)) / TURNS_PER_SEGMENT)
    segments = paths.groupBy(segment.alias("segment")).count().collect()
    done = hanging = None
    for n, rows in sorted(((r["segment"], r["count"]) for r in segments), reverse=True):
        part = paths.where(segment == n).select("conv_id", "depth", "node", "parent", "leaves", "saved", "owned")
        if hanging is not None:
            # Only the row that owns the node takes what hangs on it.
            part = part.join(hanging, on="node", how="left").select(
                "conv_id", "depth", "node", "parent",
                *[(F.col(c) + F.when(F.col("owned"), F.coalesce(f"more_{c}", F.lit(0))).otherwise(0)).alias(c)
                  for c in ("leaves", "saved")],
            )
        shards = math.ceil(rows / ROWS_PER_SHARD)
        sums = part.drop("owned").groupBy(F.pmod(F.xxhash64("conv_id"), F.lit(shards)).alias("shard")).applyInArrow(
            _subtree_sums, "node binary, leaves bigint, saved bigint"
        ).groupBy("node").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
        if len(segments) > 1:
            sums = cut_lineage(sums)
            tops = paths.where("owned").where(segment == n).where((F.col("depth") - 1) % TURNS_PER_SEGMENT == 0)
            hanging = sums.join(tops.select("node", "parent"), on="node").groupBy(F.col("parent").alias("node")).agg(
                F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
        done = sums if done is None else done.unionByName(sums)
    return done


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the prefix trie, and the conversations that end at each.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns are ordered by
    ``turn``, nulls first, and equal ones by role and text; a null role or text counts as
    empty. ``conversations`` may name conversations without any turn; they end at the root.
    An empty table has no node.

    A node has ``conv_id`` (its smallest member), ``depth``, ``parent_conv_id`` (null at the
    root), ``n_convs`` (members), ``n_children``, ``n_leaves`` and ``saved_bytes``: over its subtree,
    the bytes of each node's last text times its members but one, which is what storing each
    node once saves. ``node`` names it in the second table, (node, conv_id).
    """
    prefixes = cut_lineage(conversation_prefixes(turns, conversations))
    # A node belongs to its smallest member. It is a leaf when all its members end there.
    counted = prefixes.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.count("*").alias("n_convs"),
        (F.count_if("ends") == F.count("*")).cast("bigint").alias("leaves"),
        ((F.count("*") - 1) * F.max("n_bytes")).alias("saved"),
    ).drop("node")
    paths = cut_lineage(prefixes.join(counted, on=["conv_id", "depth"], how="left").select(
        "conv_id", "depth", "node", "parent", "n_convs", F.col("n_convs").isNotNull().alias("owned"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("leaves", "saved")],
    ))
    nodes = paths.where("owned").select("node", "parent", "conv_id", "depth", "n_convs")
    sums = _sums_by_node(paths)
    ends = prefixes.where("ends").select("node", "conv_id")
    if sums is None:
        sums = nodes.select("node", F.lit(0).alias("leaves"), F.lit(0).alias("saved"))
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(sums, on="node").join(children, on="node", how="left").join(parents, on="parent", how="left").select(
        "node", "conv_id", F.col("depth").cast("bigint").alias("depth"), "parent_conv_id", "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"), F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_bytes"),
    ), ends
