import gc
import hashlib
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from tests.llm.rows import ODD_TEXTS, documents, prose
from tourwise.llm import byte_bpe, jobs, wavelet

TEXTS = [*ODD_TEXTS, prose(500, 1, 0), "Ünïcödé 漢字仮名 12345 don't we'll   \n\n  end  ", "".join(map(chr, range(1, 1500))), "İstanbul ΣΑΣ ΣΑΣ", "a" * 3000]


def test_byte_ids_are_those_of_a_rank_encoder(spark):
    with open(jobs.tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = byte_bpe.parse_ranks(f.read())
    right = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    found = {row.doc_id: row for row in byte_bpe.encode_documents(documents(spark, TEXTS), ranks).collect()}
    for k, text in enumerate(TEXTS):
        ids = right.encode_ordinary(text or "")
        assert found[k].ids == ids and found[k].n_tokens == len(ids)
        assert found[k].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert found[k].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert byte_bpe.encode_documents(documents(spark, TEXTS).limit(0), ranks).count() == 0


def test_remembered_ids_are_nothing_to_collect():
    """A tracked object for each of many words makes every run of Python's garbage collector longer."""
    with open(jobs.tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as f:
        coder = byte_bpe.ByteBpe(byte_bpe.serialise(byte_bpe.parse_ranks(f.read())))
    for _ in range(2):
        for text in TEXTS:
            ids = np.frombuffer(coder.encode(text or ""), "<u4")
            assert coder.decode(pa.array(ids)) == (text or "").encode()
    assert coder.known and not any(map(gc.is_tracked, coder.known.values()))


def test_ranks_must_have_no_gap():
    with pytest.raises(ValueError):
        byte_bpe.serialise({b"a": 0, b"b": 2})


def test_shards_give_back_the_ids_of_whole_texts(spark, tmp_path):
    model = open(jobs.tokenizer_file("word_bpe_49k.json"), encoding="utf-8").read()
    tokenizer = Tokenizer.from_str(model)
    tokenizer.encode_special_tokens = True
    ids = random.Random(1).sample(range(-50, 1000), len(TEXTS))
    wavelet.write_shards(documents(spark, TEXTS, ids), model, str(tmp_path / "shards"), shard_tokens=3000)
    assert wavelet.read_shards(spark, str(tmp_path / "shards")).count() > 3
    found, start = {row.doc_id: row for row in wavelet.read_documents(spark, str(tmp_path / "shards")).collect()}, 0
    for k, text in sorted(zip(ids, TEXTS)):
        right = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
        assert found[k].start == start and zlib.crc32(found[k].ids) == zlib.crc32(right)
        start += len(right) // 4


def test_texts_are_encoded_together_and_each_part_of_a_word_once():
    model = open(jobs.tokenizer_file("word_bpe_49k.json"), encoding="utf-8").read()
    encoder, asked = wavelet.WordEncoder(model), []
    tokenizer = encoder.tokenizer

    class Counting:
        def encode_batch_fast(self, parts, **options):
            asked.extend(parts)
            return tokenizer.encode_batch_fast(parts, **options)
    encoder.tokenizer = Counting()
    texts = [*TEXTS, "One, one. ONE!\none", "", "... --- é. É! e\u0301, x\t\ty"]
    for _ in range(2):
        ids, sizes = encoder.encode(pa.array(texts))
        right = [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]
        assert sizes.tolist() == [len(x) for x in right]
        assert ids.tolist() == [i for x in right for i in x]
    assert len(asked) == len(set(asked)) and asked.count("one") == 1


def test_empty_table_and_null_ids(spark, tmp_path):
    model = open(jobs.tokenizer_file("word_bpe_49k.json"), encoding="utf-8").read()
    docs = documents(spark, ["one two", None, "three"], [None, None, 3])
    wavelet.write_shards(docs.limit(0), model, str(tmp_path / "none"))
    assert wavelet.read_documents(spark, str(tmp_path / "none")).count() == 0
    wavelet.write_shards(docs, model, str(tmp_path / "some"))
    rows = sorted(wavelet.read_documents(spark, str(tmp_path / "some")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, None, 3]


@pytest.mark.parametrize("n, top", [(1, 1), (7, 2), (512, 3), (513, 40), (5000, 49_000), (3000, 100_000)])
def test_matrix_answers_without_unpacking(n, top):
    ids = np.random.default_rng(n).integers(0, top, n).astype("<u4")
    matrix = wavelet.WaveletMatrix.build(ids)
    assert np.array_equal(matrix.ids(), ids)
    for at in {0, n // 3, n // 2, n - 1}:
        x = int(ids[at])
        assert matrix.access(at) == x
        assert matrix.count(x) == (ids == x).sum() and matrix.count(x, at // 2, at) == (ids[at // 2:at] == x).sum()
        places = np.flatnonzero(ids == x)
        assert matrix.occurrence(x, 0) == places[0] and matrix.occurrence(x, len(places) - 1) == places[-1]
    assert matrix.count(top + 1) == 0 and matrix.count(1 << 20) == 0
    with pytest.raises(IndexError):
        matrix.occurrence(top, 0)
