"""SimHash near-duplicates, found with BK-trees.

A text's fingerprint is 64 bits, each the majority vote of its shingles' hashes. Texts whose
fingerprints differ in at most ``max_distance`` bits are linked, and linked texts form classes.

Equal fingerprints are one node. To find the links between different ones, the 64 bits are cut into
blocks: fingerprints within the distance agree on all blocks but that many, so each is sent to one shard
per choice of agreeing blocks. A shard's fingerprints form a BK-tree (a child hangs under its parent by
their integer distance), and a search follows only the edges within the radius. The trees travel to the
fingerprints that query them through a keyed shuffle and not as a broadcast, because together they grow
with the corpus. A shard above ``shard_rows`` is cut into slices: each slice has a tree of its own, and
every other slice is sent to it once. A task keeps links as a forest, at most one row per fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourwise.llm.common import free_name, slices
from tourwise.sources.sinks import written
from tourwise.operators.components import connected

BITS = 64
#: Shingles whose bits are counted at a time.
VOTES_AT_A_TIME = 1 << 16
#: Pairs of query and tree node that a search holds at a time.
PAIRS_AT_A_TIME = 1 << 21


def fingerprint(text: str | None, shingle_words: int = 4) -> bytes:
    """SimHash of the shingles of the lower-cased (A-Z only) text, repeats included, as 8 bytes.

    A bit is 1 if it is set in over half the XXH64 hashes (seed 42). Fewer words than a shingle has are
    one shingle; no words give zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return bytes(8)
    joined, size = b" ".join(words), min(shingle_words, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - size + 1].tolist()
    ends = ends[size - 1:].tolist()
    votes, digest = np.zeros(BITS, np.int64), xxhash.xxh64_digest
    for k in range(0, len(starts), VOTES_AT_A_TIME):
        hashes = b"".join([digest(joined[s:e], 42) for s, e in zip(starts[k:k + VOTES_AT_A_TIME], ends[k:k + VOTES_AT_A_TIME])])
        votes += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return np.packbits(2 * votes > len(starts)).tobytes()


def fingerprints(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle_words: int = 4) -> DataFrame:
    """``id`` (long) and ``fingerprint`` (long, the 64 bits) of every row; null texts are empty."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            bits = b"".join(fingerprint(t, shingle_words) for t in batch.column(1).to_pylist())
            values = pa.array(np.frombuffer(bits, ">i8").astype(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), values], ["id", "fingerprint"])
    return docs.select(F.col(id).cast("long"), F.col(text)).mapInArrow(of, "id long, fingerprint long")


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The integers from each start on, as many as its count, one after the other."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(starts, counts)


def _forest(bits: np.ndarray, tree: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build a BK-tree for every run of equal values of ``tree``, whose first item is the root.

    Returns the edges as sorted keys, parent * 65 + distance, and the child of each. All trees grow one
    level at a time: items at the same node and distance follow the first of them, their new node.
    """
    items = np.flatnonzero(np.concatenate([[False], tree[1:] == tree[:-1]]))
    first = np.searchsorted(tree, tree[items])
    keys, children = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    while len(items):
        key = first * (BITS + 1) + np.bitwise_count(bits[items] ^ bits[first])
        new, at, back = np.unique(key, return_index=True, return_inverse=True)
        keys.append(new)
        children.append(items[at])
        below = items != items[at][back]
        items, first = items[below], items[at][back][below]
    keys, children = np.concatenate(keys), np.concatenate(children)
    order = np.argsort(keys)
    return keys[order], children[order]


def _near(bits: np.ndarray, edges: tuple[np.ndarray, np.ndarray], queries: np.ndarray, roots: np.ndarray,
          radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of query and tree item within ``radius``: from the roots down the edges within the radius."""
    keys, children = edges
    while len(queries):
        distance = np.bitwise_count(bits[queries] ^ bits[roots]).astype(np.int64)
        found = distance <= radius
        yield queries[found], roots[found]
        low = np.searchsorted(keys, roots * (BITS + 1) + np.maximum(distance - radius, 0))
        high = np.searchsorted(keys, roots * (BITS + 1) + np.minimum(distance + radius, BITS), "right")
        queries, roots = np.repeat(queries, high - low), children[_ranges(low, high - low)]


def _join(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the classes of ``a`` and ``b``; ``label`` points every item to the least of its class."""
    while len(a):
        a, b = label[a], label[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while True:
            up = label[label]
            if np.array_equal(up, label):
                break
            label[:] = up


def shard_links(rows: pd.DataFrame, radius: int) -> pd.DataFrame:
    """Links of the shards in ``rows`` as a forest over the nodes.

    A group is one ``tree`` and one ``guest`` slice of a shard of one ``choice`` of blocks. Rows with
    ``own`` form its tree; the guests query it.
    """
    rows = rows.sort_values(["choice", "shard", "tree", "guest", "own"], ascending=[True, True, True, True, False])
    names = rows[["choice", "shard", "tree", "guest"]].to_numpy(np.int64)
    group = np.concatenate([[0], np.cumsum((names[1:] != names[:-1]).any(axis=1))])
    bits, own = rows.fingerprint.to_numpy().view(np.uint64), rows.own.to_numpy()
    members = np.flatnonzero(own)
    # A tree's items come first in their group, so the group's first item is the root.
    keys, children = _forest(bits[members], group[members])
    edges = members[keys // (BITS + 1)] * (BITS + 1) + keys % (BITS + 1), members[children]
    size, root = np.bincount(group[members], minlength=group[-1] + 1), np.searchsorted(group, group)
    queries = np.flatnonzero((rows.tree == rows.guest).to_numpy() | ~own)
    queries = queries[size[group[queries]] > 0]
    node, label = np.unique(rows.node.to_numpy(), return_inverse=True)
    item, label = label, np.arange(len(node))
    steps = np.cumsum(size[group[queries]]) // PAIRS_AT_A_TIME
    for part in np.split(queries, np.flatnonzero(np.diff(steps)) + 1):
        for a, b in _near(bits, edges, part, root[part], radius):
            _join(label, item[a], item[b])
    linked = np.flatnonzero(label != np.arange(len(node)))
    return pd.DataFrame({"a": node[linked], "b": node[label[linked]]})


def near_links(nodes: DataFrame, max_distance: int = 4, blocks: int = 6, shard_rows: int = 4096,
               task_rows: int = 100_000) -> DataFrame:
    """Links (``a``, ``b``) that connect all ``nodes`` (node, fingerprint) within ``max_distance`` bits.

    More ``blocks`` make smaller shards and more copies of each node; the result is the same.
    """
    edges = [BITS * k // blocks for k in range(blocks + 1)]
    masks = [sum((1 << high) - (1 << low) for low, high in chosen) for chosen in combinations(zip(edges, edges[1:]), blocks - max_distance)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    shards = F.array(*(F.struct(F.lit(k).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")).alias("shard")) for k, m in enumerate(signed)))
    rows = nodes.select("node", "fingerprint", F.inline(shards))
    full = (rows.groupBy("choice", "shard").agg(F.count("*").alias("n")).where("n > 1")
            .select("choice", "shard", F.ceil(F.col("n") / shard_rows).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    other = F.sequence(F.lit(0), F.col("parts") - 1)
    # Slices i <= j meet once: the tree is that of i, and j queries it.
    meet = F.transform(other, lambda k: F.struct(F.least("part", k).alias("tree"), F.greatest("part", k).alias("guest"), (F.col("part") <= k).alias("own")))
    rows = written(rows.join(full, ["choice", "shard"]).withColumn("part", part)
                   .select("choice", "shard", "node", "fingerprint", F.inline(meet)), "shards")
    tasks = max(1, -(-rows.count() // task_rows))
    bucket = F.pmod(F.xxhash64("choice", "shard", "tree", "guest"), F.lit(tasks))
    return (rows.groupBy(bucket.alias("bucket"))
            .applyInPandas(lambda part: shard_links(part, max_distance), "a long, b long"))


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle_words: int = 4,
                    max_distance: int = 4) -> DataFrame:
    """Class every row of ``docs``: ``id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id that links lead to, the row's own included. Rows without words
    have fingerprint zero and are linked like any other. Rows with a null id get the class of their
    fingerprint's other rows, or null if there are none; repeated rows come out repeated.
    """
    prints = written(fingerprints(docs, id, text, shingle_words), "fingerprints")
    nodes = written(prints.where("id is not null").groupBy("fingerprint").agg(F.min("id").alias("node")), "nodes")
    classes = connected(near_links(nodes, max_distance))
    classes = (nodes.join(classes, "node", "left")
               .select(F.col("fingerprint").alias("of"), F.coalesce("component", "node").alias("component_id")))
    return (prints.join(classes, F.col("fingerprint") == F.col("of"), "left")
            .select(F.col("id").alias(id), F.format_string("%016x", "fingerprint").alias("fingerprint"), "component_id"))


def keep_one_per_class(docs: DataFrame, id: str = "doc_id", text: str = "text", **settings) -> DataFrame:
    """The documents of ``docs`` that stand for their class: the one with the smallest id.

    A row that repeats another's id and text goes. Rows with a null id can't be told apart and stay. Null and empty texts are
    alike, so one of them stays. Other columns may have any names.
    """
    stays = free_name("stays", docs)
    classes = near_duplicates(docs, id, text, **settings)
    stay = classes.where(F.col(id) == F.col("component_id")).select(F.col(id).alias(stays)).distinct()
    named = docs.join(stay, F.col(id) == F.col(stays), "left_semi").dropDuplicates([id, text])
    return named.unionByName(docs.where(F.col(id).isNull()))
