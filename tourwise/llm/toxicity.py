"""Toxicity classifier that treats groups of people alike.

A logistic regression on words and word beginnings. For every labelled sentence that names a group (an
identity term), the term is swapped for the others of its kind, and training penalises any change of
score. A mention of a group then neither raises nor lowers a text's score, so neutral mentions aren't
flagged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tourwise.llm.common import slices
from tourwise.sources.sinks import written
from tourwise.llm.logistic import Sparse, fit, sigmoid

WORD = re.compile(r"[^\W\d_]+")
SENTENCE = re.compile(r"[^.!?\n]+")
#: Lengths of the word beginnings that count as features besides the word.
PREFIXES = (4, 5, 6)
#: Identity terms by kind; a term is swapped for the others of its kind.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("gay", "lesbian", "straight", "bisexual", "transgender", "queer"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist", "catholic"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists", "catholics"),
    ("black", "white", "asian", "latino", "arab", "african", "european"),
    ("immigrant", "refugee", "foreigner", "citizen", "native"),
    ("immigrants", "refugees", "foreigners", "citizens", "natives"),
    ("disabled", "blind", "deaf", "autistic"),
    ("old", "elderly", "young"),
)
#: Words whose features a worker remembers before it starts anew.
REMEMBERED = 500_000
#: Labelled rows that a fit takes at most, least hashes of their ids first.
MAX_ROWS = 20_000
#: Features that a model has at most, those that tell the labels apart best.
MAX_FEATURES = 4096


def features_of(word: str) -> list[str]:
    return [word, *(f"{word[:k]}~" for k in PREFIXES if len(word) > k)]


def words_in(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


def held_out(id: Column, folds: int = 5) -> Column:
    """Whether a row is kept from training: CRC-32 of its id as text, by ``folds``, leaves 0."""
    return F.coalesce(F.crc32(id.cast("string").cast("binary")) % folds == 0, F.lit(True))


def _choose(rows: DataFrame) -> list[str]:
    """The features by which labels differ most: how far off chance their count in toxic rows is."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for label, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = list({f for word in words_in(text) for f in features_of(word)})
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array([label] * len(found), pa.int32())], ["feature", "label"])
    n, toxic = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    share = toxic / n if n else 0.0
    counts = rows.select("label", "text").mapInArrow(of, "feature string, label int").groupBy("feature").agg(F.count("*").alias("n"), F.sum("label").alias("toxic"))
    off = F.abs(F.col("toxic") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share) + 1e-9)
    found = counts.where("n >= 3").withColumn("off", off).where("off >= 3").orderBy(F.desc("off"), "feature").limit(MAX_FEATURES)
    return [row.feature for row in found.collect()]


class Toxicity:
    """Weights of features, and the bias."""

    def __init__(self, weights: dict[str, float], bias: float):
        self.weights, self.bias = weights, bias
        self.known: dict[str, list[str]] = {}

    def score(self, text: str | None) -> float:
        """0 to 1; higher: likelier toxic. Each feature counts once, wherever in the text it stands."""
        found = {f for word in words_in(text) if (known := self.of_word(word)) for f in known}
        return float(sigmoid(self.bias + sum(self.weights[f] for f in sorted(found))))

    def of_word(self, word: str) -> list[str]:
        if (found := self.known.get(word)) is None:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            found = self.known[word] = [f for f in features_of(word) if f in self.weights]
        return found


def counterfactuals(text: str | None) -> Iterator[tuple[set[str], set[str]]]:
    """Words of each sentence that names a group, and those words with the group swapped."""
    kinds = {term: kind for kind in IDENTITY_TERMS for term in kind}
    for sentence in SENTENCE.findall((text or "").lower()):
        words = words_in(sentence)
        for term in words & kinds.keys():
            for other in kinds[term]:
                if other != term:
                    yield words, words - {term} | {other}


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", id: str = "doc_id", text: str = "text",
          max_rows: int = MAX_ROWS, equal_weight: float = 10.0) -> Toxicity:
    """Fit the classifier on the rows of ``docs`` with a label, those :func:`held_out` excluded.

    At most ``max_rows`` labelled rows are used, picked by a hash of their ids; null ids and labels are left out; of several labels of
    an id the greatest counts. Without any
    labelled row every text scores 0.5 less a hair.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col(id).isNotNull() & ~held_out(F.col(id)))
              .groupBy(F.col(id).alias("of")).agg(F.max(label).cast("int").alias("label")).orderBy(F.xxhash64("of"), "of").limit(max_rows))
    texts = docs.select(F.col(id).alias("doc"), F.col(text).alias("text"))
    rows = written(texts.join(F.broadcast(chosen), F.col("doc") == F.col("of")).select("label", "text"), "labelled")
    names = _choose(rows)
    number = {name: k for k, name in enumerate(names)}
    # Identity terms have weights of their own, so that the penalty can hold them level.
    for term in (t for kind in IDENTITY_TERMS for t in kind):
        for name in features_of(term):
            number.setdefault(name, len(number))

    def numbers(words: set[str]) -> np.ndarray:
        return np.array(sorted({number[f] for word in words for f in features_of(word) if f in number}), np.int64)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column(1).to_pylist()
            swaps = [[(numbers(a), numbers(b)) for a, b in counterfactuals(t)] for t in texts]
            # Of a swap only what changes matters: features gained, and features lost as -1 - number.
            changes = [list({(*np.setdiff1d(b, a).tolist(), *(-1 - np.setdiff1d(a, b)).tolist()) for a, b in pairs}) for pairs in swaps]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([numbers(words_in(t)) for t in texts], pa.list_(pa.int64())),
                                              pa.array(changes, pa.list_(pa.list_(pa.int64())))], ["label", "features", "changes"])
    sample = rows.select("label", "text").mapInArrow(of, "label int, features array<bigint>, changes array<array<bigint>>").toArrow()
    found = [np.array(x, np.int64) for x in sample["features"].to_pylist()]
    changes = [np.array(x, np.int64) for x in sorted({tuple(x) for doc in sample["changes"].to_pylist() for x in doc if x})]
    equal = Sparse([np.where(x < 0, -1 - x, x) for x in changes], [np.where(x < 0, -1.0, 1.0) for x in changes])
    weights, bias = fit(Sparse(found), np.array(sample["label"].to_pylist(), float), len(number), equal=equal, equal_weight=equal_weight)
    return Toxicity({name: float(weights[k]) for name, k in number.items() if weights[k]}, bias if found else -1e-6)


def score_documents(docs: DataFrame, model: Toxicity, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id`` and ``score`` of every row of ``docs``; null and empty texts get the score of a text without features."""
    schema = docs.select(F.col(id).alias("id"), F.lit(0.0).alias("score")).schema

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([model.score(t) for t in batch.column(1).to_pylist()], pa.float64())], ["id", "score"])
    return docs.select(F.col(id), F.col(text)).mapInArrow(of, schema).withColumnRenamed("id", id)
