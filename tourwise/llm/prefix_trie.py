"""Trie of conversation prefixes, with totals over subtrees by time-forward processing.

Conversations that begin with the same turns share nodes, as they would share the cache of a model that reads them.
Totals travel from the leaves to the root. Nodes are sorted in reverse level order, and each sends what its subtree
holds to its parent through a priority queue, which has it ready when the parent's turn comes. This happens in two
rounds: first within shards, which are whole subtrees of nodes with few conversations, then over the nodes above them.
"""

from __future__ import annotations

import hashlib
import heapq
import math
import pickle
from collections.abc import Iterator
from tempfile import TemporaryFile

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tourwise.llm.common import slices
from tourwise.sources.sinks import written

#: Messages that a queue holds in memory.
IN_MEMORY = 200_000
#: Conversation ids, by range, that are joined to one text before they are hashed.
IDS_AT_A_TIME = 100_000


class SpillingQueue:
    """Priority queue that moves its messages to a scratch file, sorted, whenever too many are in memory.

    The file has no name and ends with the task; a task that is run again begins a new one.
    """

    def __init__(self, in_memory: int = IN_MEMORY):
        self.in_memory = in_memory
        self.heap: list[tuple] = []
        self.runs: list[tuple[tuple, int, Iterator[tuple]]] = []

    def push(self, message: tuple) -> None:
        if len(self.heap) >= self.in_memory:
            self._spill()
        heapq.heappush(self.heap, message)

    def _spill(self) -> None:
        file = TemporaryFile()
        self.heap.sort()
        for start in range(0, len(self.heap), 1000):
            pickle.dump(self.heap[start:start + 1000], file)
        file.seek(0)
        self.heap = []
        self._queue_run(len(self.runs), self._read(file))

    @staticmethod
    def _read(file) -> Iterator[tuple]:
        with file:
            while True:
                try:
                    yield from pickle.load(file)
                except EOFError:
                    return

    def _queue_run(self, number: int, run: Iterator[tuple]) -> None:
        first = next(run, None)
        if first is not None:
            heapq.heappush(self.runs, (first, number, run))

    def pop_until(self, key: tuple) -> Iterator[tuple]:
        """Take out the messages whose first part is at most ``key``."""
        while True:
            spilled = bool(self.runs) and (not self.heap or self.runs[0][0] < self.heap[0])
            least = self.runs[0][0] if spilled else self.heap[0] if self.heap else None
            if least is None or least[0] > key:
                return
            if spilled:
                _, number, run = heapq.heappop(self.runs)
                self._queue_run(number, run)
            else:
                heapq.heappop(self.heap)
            yield least


def _pass_upwards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up children, leaves and savings; the rows come in reverse level order, and by node within a level."""
    queue = SpillingQueue()
    for batch in slices(batches):
        columns = {name: batch.column(name).to_pylist() for name in ("depth", "node_a", "node_b", "parent_a", "parent_b", "is_shard_root", "n_children", "n_leaves", "saved_tokens")}
        totals = []
        for depth, a, b, parent_a, parent_b, is_root, children, leaves, saved in zip(*columns.values()):
            for _, child_leaves, child_saved in queue.pop_until((-depth, a, b)):
                children, leaves, saved = children + 1, leaves + child_leaves, saved + child_saved
            leaves = leaves or 1
            if not is_root:
                queue.push(((1 - depth, parent_a, parent_b), leaves, saved))
            totals.append((children, leaves, saved))
        for position, name in enumerate(("n_children", "n_leaves", "saved_tokens")):
            at = batch.schema.get_field_index(name)
            batch = batch.set_column(at, batch.schema.field(at), pa.array([t[position] for t in totals], pa.int64()))
        yield batch


def _forward(nodes: DataFrame) -> DataFrame:
    """Sort the nodes of each partition, which holds whole shards, and pass totals to parents."""
    return nodes.sortWithinPartitions(F.desc("depth"), "node_a", "node_b").mapInArrow(_pass_upwards, nodes.schema)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the lists of each node, whose rows come one after the other and in order."""
    key = digest = None
    done: list[tuple[int, int, str]] = []
    for batch in batches:
        for a, b, ids in zip(*(batch.column(name).to_pylist() for name in ("node_a", "node_b", "ids"))):
            if (a, b) != key:
                if digest:
                    done.append((*key, digest.hexdigest()))
                key, digest = (a, b), hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done) if done else ((), (), ()), (pa.int64(), pa.int64(), pa.string()))], ["node_a", "node_b", "ends_sha256"])
        done = []
    if digest:
        yield pa.RecordBatch.from_pydict({"node_a": [key[0]], "node_b": [key[1]], "ends_sha256": [digest.hexdigest()]})


def _steps(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One narrow row per conversation and prefix of it, the empty one included.

    A prefix goes by 128 bits: those of its turns, each hashed with its place, combined by exclusive or.
    """
    part = lambda name: F.coalesce(F.col(name), F.lit(""))
    hashed = turns.where("conv_id is not null").select(
        "conv_id", F.lit(1).alias("kind"), "turn", *(F.xxhash64(F.lit(k), part("role"), part("text")).alias(f"turn_{k}") for k in "ab"),
        F.char_length(part("text")).cast("long").alias("tokens"))
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    blank = ids.where("conv_id is not null").distinct().select("conv_id", F.lit(0).alias("kind"), *(F.lit(None).cast(hashed.schema[c].dataType).alias(c) for c in ("turn", "turn_a", "turn_b")), F.lit(0).cast("long").alias("tokens"))
    order = Window.partitionBy("conv_id").orderBy("kind", F.asc_nulls_first("turn"), "turn_a", "turn_b")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = hashed.unionByName(blank).withColumns({"depth": (F.row_number().over(order) - 1).cast("long"), "is_end": F.lead("conv_id").over(order).isNull()})
    place = lambda k: F.when(F.col("depth") == 0, F.lit(0).cast("long")).otherwise(F.xxhash64("depth", f"turn_{k}"))
    placed = placed.withColumns({f"own_{k}": place(k) for k in "ab"}).withColumns({f"node_{k}": F.bit_xor(place(k)).over(so_far) for k in "ab"})
    return placed.select("conv_id", "depth", "tokens", "is_end", "node_a", "node_b", *(F.col(f"node_{k}").bitwiseXOR(F.col(f"own_{k}")).alias(f"parent_{k}") for k in "ab"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns that conversations begin with, from the empty one at depth 0.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are ordered by ``turn``, null first; those that share a number
    come in a fixed order of their own. Null role or text is empty; rows without ``conv_id`` are left out, other columns ignored, and a
    repeated row is a further turn. ``conversations`` may name more ``conv_id``, which have no turns. No conversations give no rows.

    Returns ``conv_id`` (least of the conversations that begin so), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``
    (of the subtree), ``saved_tokens`` (characters of repeated turns in the subtree, which a shared cache saves) and ``ends_sha256`` (digest
    of the ascending ids, joined by commas, of conversations that end here).
    """
    steps = written(_steps(turns, conversations), "trie-steps")
    key, parent = ["node_a", "node_b"], ["parent_a", "parent_b"]
    nodes = written(steps.groupBy("depth", *key).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *(F.first(c).alias(c) for c in (*parent, "tokens"))), "trie-nodes")
    root = nodes.where("depth = 0").first()
    # Nodes with more conversations than this lie above the shards. There are at most this many of them on each level.
    limit = math.isqrt(root["n_convs"]) if root else 0
    above = nodes.select(*(F.col(k).alias(p) for k, p in zip(key, parent)), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent_conv_id"), (F.col("n_convs") > limit).alias("is_shard_root"))
    # Inner joins, so that adaptive execution can split the children of a node that has very many.
    nodes = nodes.where("depth > 0").join(above, ["depth", *parent]).unionByName(
        nodes.where("depth = 0").withColumns({"parent_conv_id": F.lit(None).cast("long"), "is_shard_root": F.lit(True)}))
    zero = F.lit(0).cast("long")
    nodes = written(nodes.withColumns({"n_children": zero, "n_leaves": zero, "saved_tokens": (F.col("n_convs") - 1) * F.col("tokens")}).drop("tokens"), "trie-linked")

    low, high = nodes.where(F.col("n_convs") <= limit), nodes.where(F.col("n_convs") > limit)
    # A node's least conversation runs through the root of the node's shard, and through no other shard's.
    shards = steps.join(low.where("is_shard_root").select("depth", *key), ["depth", *key]).select("conv_id", F.xxhash64("depth", *key).alias("shard"))
    low = written(_forward(low.join(shards, "conv_id").repartition("shard").drop("shard")), "trie-shards")
    sent = low.where("is_shard_root").groupBy((F.col("depth") - 1).alias("depth"), *(F.col(p).alias(k) for k, p in zip(key, parent))).agg(
        F.count("*").alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"))
    with_sent = lambda name, sum_: (F.col(name) + F.coalesce(sum_, zero)).alias(name)
    high = high.withColumn("is_shard_root", F.col("depth") == 0).join(sent, ["depth", *key], "left").select(
        *(c for c in nodes.columns if c not in ("n_children", "n_leaves", "saved_tokens")), with_sent("n_children", "children"), with_sent("n_leaves", "leaves"), with_sent("saved_tokens", "saved"))
    totals = low.unionByName(_forward(high.repartition(1)))

    ended = steps.where("is_end").groupBy(*key, F.floor(F.col("conv_id") / IDS_AT_A_TIME).alias("range")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))
    digests = ended.repartition(*key).sortWithinPartitions(*key, "range").drop("range").mapInArrow(_digests, "node_a long, node_b long, ends_sha256 string")
    return totals.join(digests, key, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
