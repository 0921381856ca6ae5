"""Token ids in wavelet matrices, one compressed file per shard.

A wavelet matrix stores a sequence of ids as bit-planes, highest bit first; after each plane the sequence
is parted stably into zeros and ones. With counts of ones per block, a plane answers rank and select, and
the matrix gives any token, counts an id in a range, and finds its occurrences, all without unpacking.

Documents lie in ascending id order. Spark's writer makes the files, so they go wherever Spark can write:
each is a Parquet file of one row with the planes, the block counts and where each document starts.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from re import escape
from string import punctuation
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Bits per counted block of a plane.
BLOCK = 512
#: A shard is closed when it holds so many tokens; a longer document has a shard of its own.
SHARD_TOKENS = 4_000_000
#: Documents handed back to Spark at a time.
DOCUMENTS_AT_A_TIME = 1000
#: Bytes of text encoded at a time, so that long texts don't pile up. Within them, each distinct word is looked up once.
TEXT_AT_A_TIME = 4_000_000
#: Parts of words whose ids a worker remembers before it starts anew.
REMEMBERED = 1_000_000

SHARD = "part int, shard int, n_tokens long, doc_ids array<bigint>, ends array<bigint>, planes array<binary>, ones array<binary>"


@dataclass
class WaveletMatrix:
    """Bit-planes of ``n`` ids: packed bits, and the ones before each block (uint32)."""

    n: int
    planes: list[bytes]
    ones: list[bytes]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        planes, ones = [], []
        bits_needed = max(1, int(ids.max()).bit_length()) if len(ids) else 1
        now = ids.astype(np.uint16 if bits_needed <= 16 else np.uint32)
        for bit in reversed(range(bits_needed)):
            one = (now >> bit & 1).astype(bool)
            packed = np.packbits(one)
            blocks = np.add.reduceat(np.bitwise_count(packed), np.arange(0, len(packed), BLOCK // 8), dtype=np.uint32) if len(ids) else np.zeros(0, np.uint32)
            planes.append(packed.tobytes())
            ones.append(np.concatenate([[0], np.cumsum(blocks)]).astype("<u4").tobytes())
            now = np.concatenate([now[~one], now[one]])
        return cls(len(ids), planes, ones)

    def _zeros(self, level: int) -> int:
        return self.n - int(np.frombuffer(self.ones[level], "<u4")[-1])

    def bit(self, level: int, at: int) -> int:
        return self.planes[level][at >> 3] >> (7 - (at & 7)) & 1

    def rank(self, level: int, at: int) -> int:
        """Ones of a plane before position ``at``."""
        block = at // BLOCK
        count = int(np.frombuffer(self.ones[level], "<u4", 1, 4 * block)[0])
        rest = int.from_bytes(self.planes[level][block * BLOCK // 8:at >> 3]).bit_count()
        return count + rest + ((self.planes[level][at >> 3] >> (8 - (at & 7))).bit_count() if at & 7 else 0)

    def select(self, level: int, bit: int, k: int) -> int:
        """Position of the ``k``-th (from 0) bit of that value in a plane."""
        low, high = 0, self.n
        while low < high:
            middle = (low + high) // 2
            ones = self.rank(level, middle + 1)
            if (ones if bit else middle + 1 - ones) <= k:
                low = middle + 1
            else:
                high = middle
        return low

    def access(self, at: int) -> int:
        """The id at a position."""
        value = 0
        for level in range(len(self.planes)):
            bit, ones = self.bit(level, at), self.rank(level, at)
            value, at = value << 1 | bit, self._zeros(level) + ones if bit else at - ones
        return value

    def _range(self, id: int, start: int, end: int) -> tuple[int, int]:
        for level in range(len(self.planes)):
            a, b = self.rank(level, start), self.rank(level, end)
            if id >> (len(self.planes) - 1 - level) & 1:
                start, end = self._zeros(level) + a, self._zeros(level) + b
            else:
                start, end = start - a, end - b
        return start, end

    def count(self, id: int, start: int = 0, end: int | None = None) -> int:
        """How often an id occurs from ``start`` to before ``end``."""
        if id >> len(self.planes):
            return 0
        low, high = self._range(id, start, self.n if end is None else end)
        return high - low

    def occurrence(self, id: int, k: int) -> int:
        """Position of the ``k``-th (from 0) occurrence of an id."""
        if k >= self.count(id):
            raise IndexError(f"{id} occurs less than {k + 1} times")
        at = self._range(id, 0, 0)[0] + k
        for level in reversed(range(len(self.planes))):
            bit = id >> (len(self.planes) - 1 - level) & 1
            at = self.select(level, bit, at - self._zeros(level) if bit else at)
        return at

    def ids(self) -> np.ndarray:
        """All ids in order: the partings are undone from the lowest plane up."""
        now = np.zeros(self.n, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level in reversed(range(len(self.planes))):
            one = np.unpackbits(np.frombuffer(self.planes[level], np.uint8), count=self.n).view(bool)
            zeros, bit = self._zeros(level), len(self.planes) - 1 - level
            before = np.empty_like(now)
            before[~one], before[one] = now[:zeros], now[zeros:] | now.dtype.type(1 << bit)
            now = before
        return now


def _parted(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Each word without its closing ASCII punctuation, in lower case if all ASCII, and that punctuation."""
    stems = pc.ascii_rtrim(words, punctuation)
    last = pc.utf8_slice_codeunits(stems, -1).dictionary_encode()
    # Some letters end in a combining mark once they are normalised, which belongs to the punctuation behind it.
    ends_word = [normalize("NFC", letter).lower()[-1:].isalnum() for letter in last.dictionary.to_pylist()]
    apart = pa.array(ends_word, pa.bool_()).take(last.indices)
    lower = pc.if_else(pc.string_is_ascii(stems), pc.ascii_lower(stems), stems)
    return pc.if_else(apart, lower, words), pc.if_else(apart, pc.replace_substring_regex(words, f"(?s)^.*[^{escape(punctuation)}]", ""), "")


class WordEncoder:
    """Encodes texts with a tokenizer whose tokens ignore case and never cross white space, remembering parts of words.

    Splits only where such a tokenizer does: at space and line feed, which it drops, and between a word's last letter or
    digit and the punctuation behind it. So the ids are those of the whole text.
    """

    def __init__(self, model: str):
        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and how many each has. Null texts count as empty."""
        split = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        parts = pa.concat_arrays(_parted(words.dictionary)).dictionary_encode()
        ids = self._ids(parts.dictionary.to_numpy(zero_copy_only=False).tolist())
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        which = parts.indices.to_numpy().reshape(2, -1).T[words.indices.to_numpy()].ravel()
        n, first = sizes[which], (np.cumsum(sizes) - sizes)[which]
        place = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        # Every text has a word, if only an empty one, and every word two parts.
        starts = 2 * split.offsets.to_numpy()[:-1]
        return np.frombuffer(b"".join(ids), "<u4")[place], np.add.reduceat(n, starts)

    def _ids(self, parts: list[str]) -> list[bytes]:
        """The ids of each part as little-endian unsigned 32-bit integers."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        if new := [part for part in parts if part not in self.known]:
            found = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
            self.known.update((part, array("I", x.ids).tobytes()) for part, x in zip(new, found))
        return list(map(self.known.__getitem__, parts))


@lru_cache(1)
def worker_encoder(model: str) -> WordEncoder:
    """The encoder of a Python worker. It serves all tasks there, which share what it remembers."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
    return WordEncoder(model)


def _by_size(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about ``TEXT_AT_A_TIME`` of text in the last column, or one longer text."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.columns[-1]), 0).to_numpy().astype(np.int64)
        starts = [0, *(np.flatnonzero(np.diff(np.cumsum(size) // TEXT_AT_A_TIME)) + 1).tolist(), batch.num_rows]
        for start, end in zip(starts, starts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


class Shard:
    """Documents on their way into one wavelet matrix."""

    def __init__(self, number: int):
        self.number, self.part, self.n_tokens = number, 0, 0
        self.doc_ids: list[int | None] = []
        self.ends: list[int] = []
        self.ids: list[bytes] = []

    def add(self, part: int, doc_id: int | None, ids: bytes) -> None:
        self.part, self.n_tokens = part, self.n_tokens + len(ids) // 4
        self.doc_ids.append(doc_id)
        self.ends.append(self.n_tokens)
        self.ids.append(ids)

    def row(self) -> pa.RecordBatch:
        matrix = WaveletMatrix.build(np.frombuffer(b"".join(self.ids), "<u4"))
        longs, binaries = pa.list_(pa.int64()), pa.list_(pa.binary())
        return pa.RecordBatch.from_arrays([
            pa.array([self.part], pa.int32()), pa.array([self.number], pa.int32()), pa.array([self.n_tokens], pa.int64()),
            pa.array([self.doc_ids], longs), pa.array([self.ends], longs), pa.array([matrix.planes], binaries), pa.array([matrix.ones], binaries),
        ], ["part", "shard", "n_tokens", "doc_ids", "ends", "planes", "ones"])


def write_shards(docs: DataFrame, tokenizer: str, path: str, end_id: int = 1, id: str = "doc_id", text: str = "text",
                 shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode every row of ``docs`` and write the ids to wavelet matrices in folder ``path``.

    ``tokenizer`` is the JSON of a tokenizer that drops white space. ``end_id`` is appended to each document.
    Documents lie in ascending ``id`` order, null ids first; null texts count as empty. Shards are numbered
    by range partition and place within it.
    """
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, end = worker_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        shard = Shard(0)
        for batch in _by_size(batches):
            found, sizes = coder.encode(batch.column(2))
            ends = np.cumsum(sizes)
            for part, doc_id, first, last in zip(*(c.to_pylist() for c in batch.columns[:2]), ends - sizes, ends):
                ids = found[first:last].tobytes() + end
                if shard.n_tokens and shard.n_tokens + len(ids) // 4 > shard_tokens:
                    yield shard.row()
                    shard = Shard(shard.number + 1)
                shard.add(part, doc_id, ids)
        if shard.n_tokens:
            yield shard.row()
    rows = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text")).repartitionByRange("id").sortWithinPartitions("id")
    (rows.select(F.spark_partition_id().alias("part"), "id", "text").mapInArrow(of, SHARD)
     .write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path))


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """The shards in a folder, with ``start``: the tokens in all shards before."""
    shards = spark.read.schema(SHARD).parquet(path)
    sizes = shards.select("part", "shard", "n_tokens")
    before = lambda window, column: F.coalesce(F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row per range partition, then the few shards within each.
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", before(Window.orderBy("part"), "n").alias("part_start"))
    starts = (sizes.join(parts, "part")
              .select("part", "shard", (F.col("part_start") + before(Window.partitionBy("part").orderBy("shard"), "n_tokens")).alias("start")))
    return shards.join(starts, ["part", "shard"])


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document in a folder of shards: ``doc_id``, ``start`` (tokens in all documents before) and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers, the end id included.
    """
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                matrix = WaveletMatrix(row["n_tokens"], row["planes"], row["ones"])
                data, ends = matrix.ids().astype("<u4"), row["ends"]
                starts = [0, *ends[:-1]]
                for low in range(0, len(ends), DOCUMENTS_AT_A_TIME):
                    part = slice(low, low + DOCUMENTS_AT_A_TIME)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(row["doc_ids"][part], pa.int64()), pa.array([row["start"] + s for s in starts[part]], pa.int64()),
                        pa.array([data[s:e].tobytes() for s, e in zip(starts[part], ends[part])], pa.binary())], ["doc_id", "start", "ids"])
    return read_shards(spark, path).mapInArrow(of, "doc_id long, start long, ids binary")
