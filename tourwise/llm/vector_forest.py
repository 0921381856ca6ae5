"""Approximate nearest neighbours by a forest of sorted hash strings.

Each tree hashes a vector to a string of bits, one for each of its random hyperplanes, and keeps the strings sorted, so that
those with a common prefix lie side by side. A search descends in every tree to the longest prefix that the query shares with
a string, and then ascends in all trees at once, to shorter and shorter prefixes, until enough candidates lie below.

The vectors are dealt over shards at random. Each has a forest of its own, and queries stream through all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tourwise.sources.sinks import written

#: Vectors in a shard, which one task holds in memory, with 12 bytes for each tree besides.
SHARD_VECTORS = 50_000
TREES, STRING_BITS = 64, 32
#: A search of a shard ascends until the prefixes of all trees together hold so many vectors, repeats included, or all there are.
GATHERED = 40_000
QUERIES_AT_A_TIME = 256

NEAREST = "query_id long, vec_id long, score double"


class Forest:
    """Sorted hash strings of some vectors in every tree."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, trees: int = TREES, seed: int = 1):
        self.ids, self.vectors = ids, vectors
        norms = np.einsum("ij,ij->i", vectors, vectors)
        self.scale = float(np.sqrt(norms.max()))
        # One more component brings all vectors to one length, so that the largest product is the smallest angle.
        rest = np.sqrt(np.maximum(0, self.scale**2 - norms))
        random = np.random.default_rng(seed)
        self.planes = [random.standard_normal((vectors.shape[1] + 1, STRING_BITS)) for _ in range(trees)]
        self.trees = []
        for planes in self.planes:
            strings = self._strings(vectors, rest, planes)
            order = np.argsort(strings, kind="stable").astype(np.int32)
            self.trees.append((strings[order], order))

    @staticmethod
    def _strings(vectors: np.ndarray, rest: np.ndarray | float, planes: np.ndarray) -> np.ndarray:
        bits = vectors @ planes[:-1] + np.multiply.outer(rest, planes[-1]) > 0
        return bits @ (np.uint64(1) << np.arange(STRING_BITS, dtype=np.uint64)[::-1])

    def _below(self, strings: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Per tree and query, the range of strings that share the first ``length`` bits."""
        shift = np.uint64(STRING_BITS - length)
        prefixes = strings >> shift
        ends = [(np.searchsorted(t, p << shift), np.searchsorted(t, (p + np.uint64(1)) << shift)) for (t, _), p in zip(self.trees, prefixes)]
        first, last = zip(*ends)
        return np.array(first), np.array(last)

    def candidates(self, queries: np.ndarray, enough: int = GATHERED) -> Iterator[np.ndarray]:
        """For each query the positions of the vectors found when all trees have ascended far enough."""
        strings = np.array([self._strings(queries, 0.0, planes) for planes in self.planes])
        first, last = self._below(strings, STRING_BITS)
        open_ = np.arange(len(queries))
        for length in reversed(range(STRING_BITS)):
            open_ = open_[(last - first).sum(axis=0)[open_] < enough]
            if not len(open_):
                break
            wider = self._below(strings[:, open_], length)
            # The trees take this step one after the other, as long as candidates are missing.
            gained = (wider[1] - wider[0]) - (last - first)[:, open_]
            before = (last - first)[:, open_].sum(axis=0) + np.cumsum(gained, axis=0) - gained
            steps = before < enough
            first[:, open_] = np.where(steps, wider[0], first[:, open_])
            last[:, open_] = np.where(steps, wider[1], last[:, open_])
        for query in range(len(queries)):
            found = np.zeros(len(self.ids), bool)
            for (_, order), a, b in zip(self.trees, first[:, query], last[:, query]):
                found[order[a:b]] = True
            yield np.flatnonzero(found)

    def nearest(self, query_ids: np.ndarray, queries: np.ndarray, top: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Per query the ids and products of its ``top`` nearest candidates and of those that tie with the last."""
        for query_id, query, found in zip(query_ids, queries, self.candidates(queries)):
            found = found[self.ids[found] != query_id]
            near = self.vectors[found] @ query
            if len(found) > top:
                # Products of equal vectors may differ in the last digit here, so a margin keeps all of them.
                least = np.partition(near, -top)[-top]
                found = found[near >= least - 1e-9 * self.scale * np.sqrt(query @ query)]
            # Added up in one fixed order, so that equal vectors get equal scores.
            score = (self.vectors[found] * query).sum(axis=1)
            order = np.lexsort((self.ids[found], -score))[:top]
            yield query_id, self.ids[found][order], score[order]


def _search(top: int):
    """Search of shards, whose vectors come first and whose queries follow, one shard after the other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, forest, parts = None, None, []
        for batch in batches:
            shards = batch.column("shard").to_numpy(zero_copy_only=False)
            kinds = batch.column("is_query").to_numpy(zero_copy_only=False)
            # Runs of rows of one shard and kind.
            edges = np.flatnonzero(np.r_[True, (shards[1:] != shards[:-1]) | (kinds[1:] != kinds[:-1])])
            for start, end in zip(edges, [*edges[1:], len(shards)]):
                rows = batch.slice(start, end - start)
                ids = rows.column("vec_id").to_numpy()
                vectors = rows.column("embedding").flatten().to_numpy().astype(np.float64).reshape(len(ids), -1)
                if shards[start] != current:
                    current, forest, parts = shards[start], None, []
                if not kinds[start]:
                    parts.append((ids, vectors))
                elif parts or forest:
                    if forest is None:
                        forest = Forest(*(np.concatenate(p) for p in zip(*parts)))
                        parts = []
                    for at in range(0, len(ids), QUERIES_AT_A_TIME):
                        found = list(forest.nearest(ids[at:at + QUERIES_AT_A_TIME], vectors[at:at + QUERIES_AT_A_TIME], top))
                        of = np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found]).astype(np.int64)
                        yield pa.RecordBatch.from_arrays([pa.array(of), *(pa.array(np.concatenate(c)) for c in list(zip(*found))[1:])], ["query_id", "vec_id", "score"])

    return run


def nearest_vectors(vectors: DataFrame, queries: DataFrame, top: int = 20) -> DataFrame:
    """For each of ``queries`` its ``top`` vectors by inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``embedding``. A vector with the query's own ``vec_id`` is no candidate; equal scores are ranked by
    ``vec_id``. Rows whose vector is null, empty, zero or has components that are null or not finite are left out, and so are rows without
    ``vec_id``. Vectors are compared with those of their own length. ``vec_id`` should be unique; of a repeated query row each finds the same.
    """
    def usable(frame: DataFrame) -> DataFrame:
        finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return frame.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
            F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))

    shards = max(1, -(-vectors.count() // SHARD_VECTORS))
    length = F.size("embedding").cast("long") * shards
    dealt = usable(vectors).withColumns({"shard": length + F.pmod(F.xxhash64("vec_id"), F.lit(shards)), "is_query": F.lit(False)})
    asked = usable(queries).distinct().withColumns({"shard": F.explode(F.sequence(length, length + shards - 1)), "is_query": F.lit(True)})
    found = dealt.unionByName(asked).repartition("shard").sortWithinPartitions("shard", "is_query").mapInArrow(_search(top), NEAREST)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return written(found, "nearest").withColumn("rank", rank).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")
