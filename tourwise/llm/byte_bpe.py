"""Byte-level BPE encoding and decoding through a sentencepiece model made from the vocabulary.

A rank file lists byte strings in merge order. Each becomes a sentencepiece piece: its bytes are mapped
to characters one by one, and its score is its negative rank, so that sentencepiece merges in rank order.
Normalisation is the identity. Texts are split into pre-tokens, which are encoded one by one; decoding maps
ids back to pieces and their characters back to bytes.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourwise.llm.common import Remembered, slices

#: Splits a text into pre-tokens; no merge crosses them.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Byte b is the character 256 + b: none of them is white space, a control character or combining.
FIRST = 0x100
CHARACTERS = {b: FIRST + b for b in range(256)}


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Byte strings and ranks of a rank file, which has lines of base64 and rank."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in content.splitlines() if line)}


def _mapped(data: bytes) -> str:
    return data.decode("latin-1").translate(CHARACTERS)


def _field(number: int, value: bytes | int | float) -> bytes:
    """A field of a protocol-buffers message."""
    def varint(n: int) -> bytes:
        out = bytearray()
        while n > 127:
            out.append(n & 127 | 128)
            n >>= 7
        return bytes(out + bytes([n]))
    if isinstance(value, bytes):
        return varint(number << 3 | 2) + varint(len(value)) + value
    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    return varint(number << 3) + varint(value)


def serialise(ranks: dict[bytes, int]) -> bytes:
    """The sentencepiece BPE model of a vocabulary whose ranks run from 0; the unknown piece comes last."""
    order = sorted(ranks, key=ranks.get)
    if [ranks[token] for token in order] != list(range(len(order))):
        raise ValueError("ranks must be 0, 1, 2, ... without a gap")
    pieces = [_field(1, _field(1, _mapped(token).encode()) + _field(2, -float(rank))) for rank, token in enumerate(order)]
    unknown = _field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    trainer = _field(2, _field(3, 2) + _field(40, len(order)))  # BPE; id of the unknown piece
    identity = _field(3, _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0))  # no prefix, trimming or escapes
    return b"".join(pieces) + unknown + trainer + identity


class ByteBpe:
    """Encoder and decoder of one vocabulary. Ids are little-endian unsigned 32-bit integers."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(k) for k in range(self.model.get_piece_size() - 1)]
        self.bytes = pa.array([bytes([ord(c) - FIRST for c in piece]) for piece in pieces], pa.binary())
        # A pre-token that is a vocabulary entry is that entry, whether or not merges lead to it.
        self.whole = {token: k for k, token in enumerate(self.bytes.to_pylist())}
        # As bytes: Python's garbage collector would go through a list for each pre-token again and again.
        self.known = Remembered(self._ids)
        self.split = regex.compile(SPLIT)

    def _ids(self, token: str) -> bytes:
        data = token.encode()
        return array("I", [self.whole[data]] if data in self.whole else self.model.encode(_mapped(data))).tobytes()

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.known.__getitem__, self.split.findall(text)))

    def decode(self, ids: pa.Array) -> bytes:
        one_text = pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), self.bytes.take(ids))
        return pc.binary_join(one_text, b"")[0].as_py()


@lru_cache(1)
def worker_coder(model: bytes) -> ByteBpe:
    """The coder of a Python worker. It serves all tasks there, which share the pre-tokens it remembers."""
    return ByteBpe(model)


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every row of ``docs`` and decode it again.

    Returns ``id``; ``ids``, the token ids; ``n_tokens``; ``ids_sha256``, of the ids as little-endian
    unsigned 32-bit integers; ``decoded_sha256``, of the decoded bytes. Null texts count as empty and have no ids.
    """
    model = serialise(ranks)
    columns = "ids array<int>, n_tokens long, ids_sha256 string, decoded_sha256 string"
    schema = docs.select(F.col(id).alias("id")).schema
    for field in docs.sparkSession.createDataFrame([], columns).schema:
        schema = schema.add(field)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = worker_coder(model)
        for batch in slices(batches):
            ids = [coder.encode(text or "") for text in batch.column(1).to_pylist()]
            counts = [len(x) // 4 for x in ids]
            flat = pa.array(np.frombuffer(b"".join(ids), "<i4"))
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *counts]), pa.int32()), flat)
            decoded = [hashlib.sha256(coder.decode(x.values)).hexdigest() for x in lists]
            yield pa.RecordBatch.from_arrays([batch.column(0), lists, pa.array(counts, pa.int64()), pa.array([hashlib.sha256(x).hexdigest() for x in ids]), pa.array(decoded)],
                                             ["id", "ids", "n_tokens", "ids_sha256", "decoded_sha256"])
    return docs.select(F.col(id), F.col(text)).mapInArrow(of, schema).withColumnRenamed("id", id)
