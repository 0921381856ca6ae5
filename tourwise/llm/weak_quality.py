"""Quality classifier trained on weak labels.

Simple labellers each vote good or bad, or abstain. They overlap and err; expectation-maximisation over
the counts of all vote patterns estimates how they vote on good and on bad documents, without any true label.
The posterior of each pattern then labels a sample of documents, on which a linear scorer with hashed
features is trained. The features are word shapes, which no labeller sees as such, so that the scorer
also tells documents on which all of them abstain.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourwise.llm.common import Remembered, slices
from tourwise.llm.logistic import Sparse, fit, sigmoid

SYMBOLS = frozenset("#*$%&|<>{}~^=+_\\@")
GOOD, BAD, ABSTAIN = "+", "-", "0"
LABELLERS = 7
#: Hashed features of the scorer.
SIZE = 1 << 14
#: Documents whose posterior labels train the scorer at most.
MAX_ROWS = 20_000
#: What a word can tell, as bits.
UPPER, SYMBOL, END, NO_LETTER = 1, 2, 4, 8


def _vote(value: float, good: float, bad: float) -> str:
    """Good up to one limit, bad from the other on, and no vote in between."""
    return GOOD if value <= good else BAD if value >= bad else ABSTAIN


def _traits(word: str) -> int:
    """The bits that hold for a word."""
    return (UPPER * word.isupper() + SYMBOL * (word[-1] in SYMBOLS or word[0] in SYMBOLS)
            + END * (word[-1] in ".!?:") + NO_LETTER * (not any(map(str.isalpha, word))))


TRAITS = Remembered(_traits)


def votes(text: str | None) -> str:
    """One character per labeller; all abstain on texts without words."""
    words = (text or "").split()
    n = len(words)
    if not n:
        return ABSTAIN * LABELLERS
    counts = Counter(map(TRAITS.__getitem__, words))
    having = lambda trait: sum(count for traits, count in counts.items() if traits & trait)
    ends = having(END)
    lines = [line for line in text.split("\n") if line.strip()]
    pairs = max(1, n - 2)
    return "".join((
        _vote(having(UPPER) / n, 0.1, 0.5),
        _vote(having(SYMBOL) / n, 0.02, 0.15),
        _vote(text.count("!") / n, 0.05, 0.3),
        # Prose has sentences of some words; lists and tables have hardly any ends, or only ends.
        GOOD if 0.02 <= ends / n <= 0.4 else BAD if n >= 50 else ABSTAIN,
        _vote(1 - len(set(zip(words, words[1:], words[2:]))) / pairs if n > 2 else 0.0, 0.1, 0.4),
        _vote(1 - len(set(lines)) / len(lines), 0.1, 0.4),
        _vote(having(NO_LETTER) / n, 0.05, 0.25),
    ))


@dataclass
class VoteModel:
    """Share of good documents, and per class, labeller and vote how often it is cast."""

    good: float
    rates: dict[str, np.ndarray]

    def posterior(self, pattern: str) -> float:
        """Probability that a document with these votes is good."""
        odds = np.log(self.good) - np.log(1 - self.good)
        odds += sum(np.log(self.rates[vote][1, k]) - np.log(self.rates[vote][0, k]) for k, vote in enumerate(pattern))
        return float(sigmoid(odds))


def estimate(patterns: dict[str, int], steps: int = 100, first_bad: float = 0.0) -> VoteModel:
    """Expectation-maximisation over vote patterns and their counts.

    Patterns with a larger share of bad votes than ``first_bad`` start as bad. Without any document every
    pattern is as likely good as bad.
    """
    names, counts = list(patterns), np.array(list(patterns.values()), float)
    k = len(names[0]) if names else LABELLERS
    cast = {vote: np.array([[c == vote for c in name] for name in names], float).reshape(len(names), k) for vote in (GOOD, BAD, ABSTAIN)}
    # Each labeller looks for a flaw of its own, so that at first any share of bad votes above chance counts.
    posterior = np.where(cast[BAD].sum(axis=1) > first_bad * k, 0.1, 0.9)
    for _ in range(steps):
        weight = np.stack([(1 - posterior) * counts, posterior * counts])
        total = weight.sum(axis=1)
        model = VoteModel(float((total[1] + 1) / (total.sum() + 2)), {vote: (weight @ x + 1) / (total[:, None] + 3) for vote, x in cast.items()})
        posterior = np.array([model.posterior(name) for name in names])
    return model


def _shape(word: str) -> int:
    """Hash of a word's shape."""
    shape = ["A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else c for c in word]
    # Runs count once: "Xaa," and "Xaaaa," are alike.
    return xxhash.xxh32_intdigest("".join(c for k, c in enumerate(shape) if not k or c != shape[k - 1]).encode())


SHAPES = Remembered(_shape)


def shapes(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of a text, one per word shape and pair of neighbours', and the square roots of their shares."""
    words = np.fromiter(map(SHAPES.__getitem__, (text or "").split()), np.int64)
    pairs = (words[:-1] * 31 + words[1:]) % (SIZE // 2) + SIZE // 2
    features, counts = np.unique(np.concatenate([words % (SIZE // 2), pairs]), return_counts=True)
    return features, np.sqrt(counts / max(1, len(words)))


@dataclass
class Scorer:
    votes: VoteModel
    weights: np.ndarray
    bias: float


def train(docs: DataFrame, text: str = "text", max_rows: int = MAX_ROWS) -> Scorer:
    """Estimate the labellers from the votes on all of ``docs``, and fit the scorer to about ``max_rows`` posteriors."""
    def patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter(votes(t) for batch in slices(batches) for t in batch.column(0).to_pylist())
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], ["votes", "n"])
    # At most 3 ** 7 patterns.
    counts = {row.votes: row.n for row in docs.select(text).mapInArrow(patterns, "votes string, n long").groupBy("votes").agg(F.sum("n").alias("n")).collect()}
    model = estimate(counts)

    def shaped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column(0).to_pylist()
            found = [shapes(t) for t in texts]
            yield pa.RecordBatch.from_arrays([pa.array([model.posterior(votes(t)) for t in texts], pa.float64()), pa.array([f for f, _ in found], pa.list_(pa.int64())),
                                              pa.array([v for _, v in found], pa.list_(pa.float64()))], ["label", "features", "values"])
    spread = F.pmod(F.xxhash64(*docs.columns), F.lit(1_000_003))
    sample = (docs.where(spread < 1_000_003 * min(1.0, max_rows / max(1, sum(counts.values())))).select(text)
              .mapInArrow(shaped, "label double, features array<bigint>, values array<double>").limit(2 * max_rows).toArrow())
    rows = Sparse([np.array(x, np.int64) for x in sample["features"].to_pylist()], [np.array(x) for x in sample["values"].to_pylist()])
    return Scorer(model, *fit(rows, np.array(sample["label"].to_pylist(), float), SIZE, l2=1e-5))


def score_quality(docs: DataFrame, scorer: Scorer, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``votes``, ``posterior`` and ``score`` (both 0 to 1, higher: better) of every row of ``docs``, and ``kept``.

    ``kept`` is true from a score of 0.5 on. Null and empty texts score 0.
    """
    schema = docs.select(F.col(id).alias("id"), F.lit("").alias("votes"), F.lit(0.0).alias("posterior"), F.lit(0.0).alias("score")).schema

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column(1).to_pylist()
            cast = [votes(t) for t in texts]
            scores = [float(sigmoid(values @ scorer.weights[features] + scorer.bias)) if len(features) else 0.0 for features, values in map(shapes, texts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cast, pa.string()), pa.array([scorer.votes.posterior(c) for c in cast], pa.float64()), pa.array(scores, pa.float64())],
                                             ["id", "votes", "posterior", "score"])
    return docs.select(F.col(id), F.col(text)).mapInArrow(of, schema).withColumn("kept", F.col("score") >= 0.5).withColumnRenamed("id", id)
