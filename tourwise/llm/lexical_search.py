"""Ranked lexical search through bit-sliced Bloom signatures.

The index holds documents in blocks. For each bit of the signatures a block has one slice: a bitmap of the documents that set it.
The slices of a term, combined by AND, show every document that has it and a few that don't. Terms that occur at least 2, 4, 8
and so on times in a document are entered once more for each of these levels. So the weighted sums over a query's terms are upper
bounds of the scores. Documents whose bound reaches the score of the last place are scored exactly from their texts.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tourwise.llm.common import Remembered, slices
from tourwise.sources.sinks import written

#: Bytes that separate terms (ASCII but for letters and digits) become blanks, and A-Z small letters.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Slices that a term is found by, bits of a signature for each entry, and bytes of a block's slices.
HASHES, BITS_PER_ENTRY, BLOCK_BYTES = 3, 10, 1 << 22
#: Documents in a block at most.
BLOCK_DOCUMENTS = 4096
#: Queries that are answered together; all that tasks get from the driver is their terms.
QUERIES_AT_A_TIME = 2000
#: Length normalisation in hundredths, and the saturation of repeated terms.
LENGTH_SHARE, SATURATION = 90, 8

BLOCKS = "bits int, doc_id binary, n_terms binary, most binary, slices binary"


def terms_of(text: bytes | None) -> list[bytes]:
    """Terms of a UTF-8 text: runs of letters, digits and characters beyond ASCII, A-Z in lower case."""
    return (text or b"").translate(TERM_BYTES).split()


def _saturated(count: np.ndarray | int, norm: np.ndarray | int) -> np.ndarray | int:
    """What a term's weight is multiplied by, rounded down."""
    return 1_000_000_000 * count // (1000 * count + SATURATION * norm)


def _norm(n_terms: np.ndarray | int, documents: int, total: int) -> np.ndarray | int:
    return 100 - LENGTH_SHARE + LENGTH_SHARE * n_terms * documents // total


def _rows(hashes: np.ndarray, level: int, bits: int) -> np.ndarray:
    """For each term hash its ``HASHES`` slices at a level."""
    hashes = hashes ^ np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)
    step = (hashes >> np.uint64(32)) | np.uint64(1)
    return ((hashes[:, None] + step[:, None] * np.arange(HASHES, dtype=np.uint64)) % np.uint64(bits)).astype(np.int64)


class _Block:
    """Documents with signatures of one width."""

    def __init__(self, bits: int):
        self.bits = bits
        self.size = min(BLOCK_DOCUMENTS, max(8, BLOCK_BYTES * 8 // bits // 8 * 8))
        self.slices = np.zeros((bits, self.size // 8), np.uint8)
        self.about: list[tuple[int, int, int]] = []

    def add(self, about: tuple[int, int, int], entries: list[np.ndarray]) -> None:
        at = len(self.about)
        for level, hashes in enumerate(entries):
            self.slices[_rows(hashes, level, self.bits).ravel(), at // 8] |= np.uint8(1 << at % 8)
        self.about.append(about)

    def row(self) -> pa.RecordBatch:
        about = np.array(self.about, np.int64)
        columns = [c.tobytes() for c in (*about.T, self.slices[:, :-(-len(about) // 8)])]
        return pa.RecordBatch.from_arrays([pa.array([self.bits], pa.int32()), *(pa.array([c], pa.binary()) for c in columns)], ["bits", "doc_id", "n_terms", "most", "slices"])


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hash_of = Remembered(xxhash.xxh64_intdigest)
    blocks: dict[int, _Block] = {}
    for batch in slices(batches):
        for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
            counts = Counter(terms_of(text.as_py()))
            if not counts:
                continue
            hashes = np.fromiter(map(hash_of.__getitem__, counts), np.uint64, len(counts))
            times = np.fromiter(counts.values(), np.int64, len(counts))
            # Level by level the terms that occur at least 1, 2, 4, 8 and so on times.
            entries = [hashes[times >> level > 0] for level in range(int(times.max()).bit_length())]
            # Widths are powers of two, so that a block's documents have about as many terms each.
            bits = 1 << max(8, (BITS_PER_ENTRY * sum(map(len, entries)) - 1).bit_length())
            if bits not in blocks:
                blocks[bits] = _Block(bits)
            block = blocks[bits]
            block.add((doc_id.as_py(), int(times.sum()), int(times.max())), entries)
            if len(block.about) == block.size:
                yield blocks.pop(bits).row()
    for block in blocks.values():
        yield block.row()


def _texts(docs: DataFrame) -> DataFrame:
    return docs.where("doc_id is not null").select("doc_id", F.col("text").cast("binary").alias("text"))


def index_documents(docs: DataFrame) -> DataFrame:
    """Signatures of all documents that have a term, written to the shared folder."""
    return written(_texts(docs).mapInArrow(_signatures, BLOCKS), "signatures")


@dataclass(frozen=True)
class Queries:
    """Distinct terms of a batch of queries with their weights; each query has the positions of its terms."""

    terms: list[bytes]
    weights: np.ndarray
    members: dict[int, np.ndarray]
    documents: int
    total: int


def _frequencies(docs: DataFrame, terms: list[bytes]) -> np.ndarray:
    """In how many documents each term occurs."""
    place = {term: k for k, term in enumerate(terms)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(terms), np.int64)
        for batch in slices(batches):
            for text in batch.column("text"):
                found[[place[t] for t in place.keys() & set(terms_of(text.as_py()))]] += 1
        held = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(found[held])], ["term", "n"])

    out = np.zeros(len(terms), np.int64)
    for term, n in _texts(docs).select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        out[term] = n
    return out


def _bounds(queries: Queries, block: dict) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """Ids of a block's documents, and per query the upper bound of each one's score."""
    doc_id, n_terms, most = (np.frombuffer(block[c], np.int64) for c in ("doc_id", "n_terms", "most"))
    held = np.frombuffer(block["slices"], np.uint8).reshape(block["bits"], -1)
    hashes = np.array([xxhash.xxh64_intdigest(t) for t in queries.terms], np.uint64)
    norm = _norm(n_terms, queries.documents, queries.total)
    bounds = {query: np.zeros(len(doc_id), np.int64) for query in queries.members}
    below = np.zeros(len(doc_id), np.int64)
    for level in range(int(most.max()).bit_length()):
        # A term of this level occurs less often than the next one asks for, and at most as often as any term of the document.
        reached = _saturated(np.minimum(most, 2 ** (level + 1) - 1), norm)
        rows = _rows(hashes, level, block["bits"])
        some = np.bitwise_and.reduce(held[rows], axis=1)
        here = some.any(axis=1)
        for query, members in queries.members.items():
            members = members[here[members]]
            if len(members):
                has = np.unpackbits(some[members], axis=1, count=len(doc_id), bitorder="little")
                # Products of weights up to 2**15 with 0 and 1 are exact in single precision.
                bounds[query] += (queries.weights[members].astype(np.float32) @ has.astype(np.float32)).astype(np.int64) * (reached - below)
        below = reached
    return doc_id, bounds


PAIRS = "query long, doc_id long, score long"


def _pairs(found: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    query = [np.full(len(ids), q, np.int64) for q, ids, _ in found]
    columns = [np.concatenate(c) if found else np.zeros(0, np.int64) for c in (query, [f[1] for f in found], [f[2] for f in found])]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query", "doc_id", "score"])


def _candidates(index: DataFrame, queries: Queries, least: dict[int, int] | None, best: int) -> DataFrame:
    """Documents whose bound reaches ``least`` of the query; without it, those with the ``best`` bounds of each block."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                doc_id, bounds = _bounds(queries, block)
                found = []
                for query, bound in bounds.items():
                    if least is None:
                        at = np.argpartition(-bound, best - 1)[:best] if len(bound) > best else np.arange(len(bound))
                        at = at[bound[at] > 0]
                    else:
                        at = np.flatnonzero(bound >= least.get(query, 1))
                    found.append((query, doc_id[at], bound[at]))
                yield _pairs(found)

    return index.mapInArrow(search, PAIRS)


def _scored(docs: DataFrame, candidates: DataFrame, queries: Queries) -> DataFrame:
    """Exact scores of pairs of queries and documents, from the documents' whole texts."""
    wanted = candidates.groupBy("doc_id").agg(F.collect_list("query").alias("queries"))

    place = {term: k for k, term in enumerate(queries.terms)}

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for doc_id, text, asked in zip(*(batch.column(c) for c in ("doc_id", "text", "queries"))):
                terms = terms_of(text.as_py())
                counts, norm = Counter(terms), _norm(len(terms), queries.documents, queries.total)
                held = np.zeros(len(place), np.int64)
                for term in place.keys() & counts.keys():
                    held[place[term]] = counts[term]
                parts = queries.weights * _saturated(held, norm)
                rows += [(query, doc_id.as_py(), int(parts[queries.members[query]].sum())) for query in asked.as_py()]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * 3, ["query", "doc_id", "score"])

    return _texts(docs).join(wanted, "doc_id").mapInArrow(score, PAIRS).where("score > 0")


def _ranked(scores: DataFrame, top: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    return scores.withColumn("rank", rank).where(F.col("rank") <= top)


def search(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` documents for each row of ``items``, by the terms that they share: ``item_id``, ``rank``, ``doc_id``, ``score``.

    A term weighs more the fewer documents hold it, and counts more the more often it occurs in the document for its length. Equal
    scores are ranked by ``doc_id``, which should be unique; rows without it are left out. Null and empty texts have no terms and match nothing.
    Repeated rows of ``items`` count once; rows that share an ``item_id`` but not the text are ranked apart. Other columns are ignored.
    """
    index = index_documents(docs)
    size = written(index.mapInArrow(_sizes, "documents long, total long"), "sizes").agg(F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("total"), F.lit(0))).first()
    numbered = written(items.select("item_id", "text").distinct().withColumn("query", F.monotonically_increasing_id()), "queries")
    answers = None
    texts = numbered.orderBy("query").select("query", F.col("text").cast("binary")).toLocalIterator()
    for asked in _batches(texts, QUERIES_AT_A_TIME):
        found = _answer(docs, index, asked, *size, top)
        answers = found if answers is None else answers.union(found)
    if answers is None:
        answers = docs.sparkSession.createDataFrame([], f"{PAIRS}, rank int")
    return answers.join(numbered, "query").select("item_id", "rank", "doc_id", "score")


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_terms = [np.frombuffer(b.as_py(), np.int64) for b in batch.column("n_terms")]
        yield pa.RecordBatch.from_pydict({"documents": [sum(map(len, n_terms))], "total": [sum(int(n.sum()) for n in n_terms)]})


def _batches(rows: Iterator, size: int) -> Iterator[list]:
    batch = []
    for row in rows:
        batch.append(row)
        if len(batch) == size:
            yield batch
            batch = []
    if batch:
        yield batch


def _answer(docs: DataFrame, index: DataFrame, asked: list, documents: int, total: int, top: int) -> DataFrame:
    """Ranked documents for a batch of queries."""
    place: dict[bytes, int] = defaultdict(lambda: len(place))
    members = {row["query"]: np.array(sorted({place[t] for t in terms_of(row["text"] and bytes(row["text"]))}), np.int64) for row in asked}
    terms = list(place)
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in _frequencies(docs, terms)], np.int64)
    queries = Queries(terms, weights, members, documents, total)
    # The scores of some likely documents show what the last place needs at least.
    likely = _ranked(_candidates(index, queries, None, top), 2 * top)
    first = _ranked(_scored(docs, likely, queries), top).where(F.col("rank") == top)
    least = {row["query"]: row["score"] for row in first.collect()}
    exact = _scored(docs, _candidates(index, queries, least, top), queries)
    return written(_ranked(exact, top), "ranked")
