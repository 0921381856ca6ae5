"""The corpus operators applied to whole tables: ``job(spark, root)`` reads ``<root>/<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourwise.llm import (byte_bpe, decontaminate, lexical_search, line_rules, pseudo_likelihood, secrets, simhash, toxicity, vector_forest, warc,
                          wavelet, weak_quality)
from tourwise.session import new_run_folder


def _read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Pseudo-log-likelihood of every document under a network trained on all of them."""
    return pseudo_likelihood.train_and_score(_read(spark, root, "documents"))


def line_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its word and repetition counts, and whether the rules on repeated lines keep it."""
    judged = line_rules.apply_line_rules(_read(spark, root, "documents"), carry=["doc_id"])
    return judged.select("doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "left_chars")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item: one row per document and item."""
    found = decontaminate.find_leaks(_read(spark, root, "documents"), _read(spark, root, "benchmark"))
    return found.select("doc.doc_id", "item_id", "start_word", "n_words", "similarity")


def token_shards(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of all documents to wavelet matrices, and describe each document as read back."""
    path = new_run_folder(spark, "token-shards")
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as model:
        wavelet.write_shards(_read(spark, root, "documents"), model.read(), path)
    read = wavelet.read_documents(spark, path)
    return read.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Spans of secrets in every document, with counts and a digest of those that plain patterns find."""
    found = secrets.find_secrets(_read(spark, root, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    plain = F.filter("spans", lambda s: s["kind"] != "named")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(plain), 256).alias("base_sha256"), listed("spans").alias("spans"))


def byte_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded by byte-level BPE and decoded again, as digests of the ids and bytes."""
    return encoded(spark, _read(spark, root, "documents")).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def encoded(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with their token ids in the byte-level vocabulary of ``TOKENIZER_DIR``."""
    with open(tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as ranks:
        return byte_bpe.encode_documents(docs, byte_bpe.parse_ranks(ranks.read()))


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return simhash.near_duplicates(_read(spark, root, "documents"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to WARC archives, and describe each capture as assembled from them."""
    path = new_run_folder(spark, "archives")
    warc.write_captures(_read(spark, root, "pages"), path)
    captures = warc.assemble(warc.read_records(spark, path), payloads=False)
    page = lambda record_id: F.regexp_extract(record_id, r"^<urn:capture:(-?\d+):", 1).try_cast("long")
    return captures.select(
        page("capture_id").alias("page_id"), F.coalesce("response.payload_bytes", F.col("metadata.fields")["payload-length"].cast("long")).alias("payload_bytes"),
        F.col("response.payload_digest").alias("payload_digest"), F.col("response.record_type").alias("record_type"), page("response.refers_to").alias("refers_to"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by a classifier fitted to the labels that aren't held out."""
    docs = _read(spark, root, "documents")
    scored = toxicity.score_documents(docs, toxicity.train(docs, _read(spark, root, "labels")))
    return scored.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, by a scorer trained on weak labels."""
    docs = _read(spark, root, "documents")
    return weak_quality.score_quality(docs, weak_quality.train(docs))


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return lexical_search.search(_read(spark, root, "documents"), _read(spark, root, "benchmark"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The twenty nearest neighbours of every twentieth embedding."""
    vectors = _read(spark, root, "embeddings")
    return vector_forest.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))
