"""Masked pseudo-likelihood of documents under a bidirectional window network.

A small numpy network predicts every token from the tokens on both sides of it. The sum of the
conditional log-probabilities of all tokens is the document's pseudo-log-likelihood.

Tokens are words, numbered by frequency. They are the leaves of a binary tree that halves the corpus's tokens at every
node, so a frequent word takes few steps and a rare one some twenty. At each node the context decides between left and right:
by how the corpus divides there, and by a vector of the node. So every word is predicted from its context, and the
probabilities of all words add up to one. Nodes near the root and frequent words have vectors of their own, others share
some by their number.

Training runs where the data is: each round, every partition trains from the same weights on its share of the positions,
and the weights are averaged by the number of positions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourwise.llm.common import slices, words_of
from tourwise.sources.sinks import written

#: Numbers that words are hashed to. Beyond some millions of distinct words, which the driver could not hold, some share one.
HASHED = 1 << 22
#: Vectors of context words (0 stands for the outside of a document) and of nodes; half of each are shared.
WORD_VECTORS, NODE_VECTORS = 1024, 128
HIDDEN = 24
#: Tokens on each side that the network sees.
WINDOW = 2
SIDES = [*range(-WINDOW, 0), *range(1, WINDOW + 1)]
TRAINED_AT_A_TIME, SCORED_AT_A_TIME = 2048, 2048
SHAPES = {"context": (len(SIDES) * WORD_VECTORS, HIDDEN), "hidden_bias": (HIDDEN,), "node": (NODE_VECTORS, HIDDEN)}
ROOT, LEAF = 0, -1


@dataclass
class Tree:
    """Node ``k`` divides the words, in order of frequency, before word ``split[k]``.

    ``below`` has the nodes to the left and right, ``prior`` the log-odds of the right side in the corpus, ``vector`` the number
    of the node's vector.
    """

    split: np.ndarray
    below: np.ndarray
    prior: np.ndarray
    vector: np.ndarray


@dataclass
class Model:
    """``words`` are the hashed numbers that occur, by frequency; ``weights`` are those of the network, one after the other."""

    words: np.ndarray
    tree: Tree
    weights: np.ndarray


def _named(weights: np.ndarray) -> dict[str, np.ndarray]:
    """Views of the flat weights by name."""
    ends = np.cumsum([np.prod(shape) for shape in SHAPES.values()])
    return {name: part.reshape(shape) for (name, shape), part in zip(SHAPES.items(), np.split(weights, ends[:-1]))}


def build_tree(counts: np.ndarray) -> Tree:
    """Tree over words with these counts, which fall; level by level each range of words is cut where half of its tokens are."""
    mass = np.concatenate([[0], np.cumsum(counts, dtype=float)])
    first, last = (np.array([end] if len(counts) > 1 else [], int) for end in (0, len(counts)))
    splits, belows, priors, n_nodes = [], [], [], 0
    while len(first):
        half = (mass[first] + mass[last]) / 2
        cut = np.searchsorted(mass, half)
        cut -= half - mass[cut - 1] < mass[cut] - half
        cut = np.clip(cut, first + 1, last - 1)
        splits.append(cut)
        priors.append(np.log((mass[last] - mass[cut]) / (mass[cut] - mass[first])))
        starts, ends = np.stack([first, cut], axis=1).ravel(), np.stack([cut, last], axis=1).ravel()
        inner = ends - starts > 1
        n_nodes += len(cut)
        belows.append(np.where(inner, n_nodes + np.cumsum(inner) - 1, LEAF).reshape(-1, 2))
        first, last = starts[inner], ends[inner]
    split, below, prior = (np.concatenate([empty, *levels]) for empty, levels in (
        (np.zeros(0, np.int32), splits), (np.zeros((0, 2), np.int32), belows), (np.zeros(0), priors)))
    return Tree(split.astype(np.int32), below.astype(np.int32), prior.astype(np.float32), _shared(np.arange(n_nodes), NODE_VECTORS).astype(np.int16))


def first_model(counts: np.ndarray) -> Model:
    """A fresh network, which knows no more than how often each hashed number occurs. Those never seen are one rare word."""
    order = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]
    weights = np.random.default_rng(0).normal(0, 0.1, sum(np.prod(s) for s in SHAPES.values())).astype(np.float32)
    _named(weights)["node"][:] = 0
    return Model(order.astype(np.int32), build_tree(np.append(counts[order], 1)), weights)


def ranks(words: np.ndarray) -> np.ndarray:
    """The place by frequency of every hashed number."""
    rank = np.full(HASHED, len(words), np.int32)
    rank[words] = np.arange(len(words), dtype=np.int32)
    return rank


def number_words(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id`` and ``words`` of every row: the hashed numbers of the words of its text. A null text has none."""
    numbers = F.transform(words_of(F.col(text)), lambda word: F.xxhash64(word).bitwiseAND(F.lit(HASHED - 1)).cast("int"))
    return docs.select(F.col(id), numbers.alias("words"))


def count_words(numbered: DataFrame) -> np.ndarray:
    """How often each hashed number occurs in all documents of :func:`number_words`."""
    found = numbered.select(F.explode("words").alias("number")).groupBy("number").agg(F.count("*").alias("n")).toArrow()
    counts = np.zeros(HASHED, np.int64)
    counts[found["number"].to_numpy()] = found["n"].to_numpy()
    return counts


def _numbered(batch: pa.RecordBatch, rank: np.ndarray) -> list[np.ndarray]:
    """The words of each document by their place in ``rank``."""
    words = batch.column("words")
    ends = words.offsets.to_numpy() - words.offsets[0].as_py()
    return np.split(rank[words.flatten().to_numpy()], ends[1:-1])


def _shared(number: np.ndarray, vectors: int) -> np.ndarray:
    """Vector of each number: its own in the first half, one of the second half for greater numbers."""
    half, number = vectors // 2, np.asarray(number, np.int64)
    return np.where(number < half, number, half + (number * 0x9E3779B1 >> 12) % half)


def _in_a_row(docs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of all ``docs``, a row of their context vectors with the outside around every document, and each word's place in it."""
    words = np.concatenate([np.zeros(0, np.int32), *docs])
    place = np.arange(len(words)) + np.repeat(WINDOW * (1 + 2 * np.arange(len(docs))), [len(doc) for doc in docs])
    context = np.zeros(len(words) + 2 * WINDOW * len(docs), np.int16)
    context[place] = 1 + _shared(words, WORD_VECTORS - 2)
    return words, context, place


def _sides(context: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Context vectors on both sides of places ``at``, one row for each side."""
    return np.stack([context[at + side] + np.int16(k * WORD_VECTORS) for k, side in enumerate(SIDES)])


def _hidden(net: dict[str, np.ndarray], sides: np.ndarray) -> np.ndarray:
    return np.tanh(sum(net["context"].take(side, axis=0) for side in sides) + net["hidden_bias"])


class Paths:
    """The steps from the root to some words, worked out once for each distinct word. Those of a word lie side by side."""

    def __init__(self, tree: Tree, words: np.ndarray):
        distinct, self.of = np.unique(words, return_inverse=True)
        at = np.arange(len(distinct)) if len(tree.split) else np.zeros(0, np.int64)
        node, levels, self.depth = np.full(len(at), ROOT, np.int32), [], np.zeros(len(distinct), np.int64)
        while len(at):
            right = distinct[at] >= tree.split[node]
            levels.append((at, node, right))
            self.depth[at] += 1
            node = tree.below[node, right.view(np.int8)]
            inner = node != LEAF
            at, node = at[inner], node[inner]
        self.start = np.cumsum(self.depth) - self.depth
        nodes, self.right = np.zeros(self.depth.sum(), np.int32), np.zeros(self.depth.sum(), bool)
        for level, (at, node, right) in enumerate(levels):
            nodes[self.start[at] + level], self.right[self.start[at] + level] = node, right
        self.vector, self.prior = tree.vector[nodes], tree.prior[nodes]

    def odds(self, net: dict[str, np.ndarray], hidden: np.ndarray, part: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All steps to the words in ``part``, whose contexts are ``hidden``: cell in a table of words by node vectors, log-odds of
        going right, and whether it does."""
        of = self.of[part]
        depth = self.depth.take(of)
        place = np.repeat(self.start.take(of) - np.cumsum(depth) + depth, depth)
        place += np.arange(len(place))
        cell = np.repeat(np.arange(0, len(of) * NODE_VECTORS, NODE_VECTORS), depth)
        cell += self.vector.take(place)
        return cell, (hidden @ net["node"].T).ravel().take(cell) + self.prior.take(place), self.right.take(place)


def train_step(weights: np.ndarray, squares: np.ndarray, sides: np.ndarray, paths: Paths, part: np.ndarray | slice, rate: float = 0.1) -> None:
    """One Adagrad step on some masked positions, in place."""
    net, slope, sides = _named(weights), np.zeros_like(weights), sides[:, part]
    slopes, hidden = _named(slope), _hidden(net, sides)
    cell, odds, right = paths.odds(net, hidden, part)
    error = np.zeros(len(hidden) * NODE_VECTORS, weights.dtype)
    np.add.at(error, cell, (1 / (1 + np.exp(-odds)) - right) / len(hidden))
    error = error.reshape(-1, NODE_VECTORS)
    slopes["node"][:] = error.T @ hidden
    down = (error @ net["node"]) * (1 - hidden ** 2)
    slopes["hidden_bias"][:] = down.sum(axis=0)
    # Added in pairs, as complex numbers, which takes half as many additions.
    pair = np.result_type(weights, np.complex64)
    cells = (sides[:, :, None] * np.intp(HIDDEN // 2) + np.arange(HIDDEN // 2)).ravel()
    np.add.at(slopes["context"].view(pair).reshape(-1), cells, np.tile(down.view(pair).ravel(), len(sides)))
    squares += slope * slope
    slope *= rate
    slope /= np.sqrt(squares) + 1e-6
    weights -= slope


def masked(n_tokens: int, offset: int, rounds: int) -> np.ndarray:
    """Positions that round ``offset`` trains on; every token is the target of one of the ``rounds``."""
    return np.arange(offset, n_tokens, rounds)


def train(docs: DataFrame, text: str = "text", rounds: int = 2) -> Model:
    """Count all words of ``docs`` and train the network on every token, in ``rounds`` passes over every document.

    Null and empty texts add nothing, and repeated rows count each time. Without any words the model knows one rare word.
    """
    numbered = written(number_words(docs.select(F.lit(0).alias("row"), F.col(text).alias("text")), "row"), "numbered-words")
    return fit(first_model(count_words(numbered)), numbered, rounds)


def fit(model: Model, numbered: DataFrame, rounds: int = 2) -> Model:
    """The model after training on the documents of :func:`number_words`."""
    for offset in range(rounds):
        def of(batches: Iterator[pa.RecordBatch], known=model.words, tree=model.tree, start=model.weights, offset=offset) -> Iterator[pa.RecordBatch]:
            weights, squares, trained = start.copy(), np.zeros_like(start), 0
            docs, waiting, rank = [], 0, ranks(known)
            for batch in slices(batches):
                for words in _numbered(batch, rank):
                    docs.append(words)
                    waiting += len(words)
                    if waiting >= 16 * TRAINED_AT_A_TIME * rounds:
                        trained += _steps(tree, weights, squares, docs, offset, rounds)
                        docs, waiting = [], 0
            trained += _steps(tree, weights, squares, docs, offset, rounds)
            if trained:
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(weights), dtype=np.int32)), pa.array(weights.astype(float) * trained),
                                                  pa.array(np.full(len(weights), float(trained)))], ["at", "weighted", "n"])
        mean = (numbered.select("words").mapInArrow(of, "at int, weighted double, n double").groupBy("at")
                .agg((F.sum("weighted") / F.sum("n")).alias("weight")).toArrow())
        weights = model.weights.copy()
        weights[mean["at"].to_numpy()] = mean["weight"].to_numpy()
        model = Model(model.words, model.tree, weights)
    return model


def _steps(tree: Tree, weights: np.ndarray, squares: np.ndarray, docs: list[np.ndarray], offset: int, rounds: int) -> int:
    """Train on this round's positions of some documents in an order that mixes them; their number."""
    words, context, place = _in_a_row(docs)
    first = np.cumsum([0, *map(len, docs)])
    at = np.concatenate([np.zeros(0, np.int64), *(start + masked(len(doc), offset, rounds) for start, doc in zip(first, docs))])
    order = np.random.default_rng(len(at)).permutation(at)
    sides, paths = _sides(context, place[order]), Paths(tree, words[order])
    for k in range(0, len(order), TRAINED_AT_A_TIME):
        train_step(weights, squares, sides, paths, slice(k, k + TRAINED_AT_A_TIME))
    return len(at)


def log_likelihoods(model: Model, docs: list[np.ndarray]) -> np.ndarray:
    """Pseudo-log-likelihood of each document, given as numbered words; 0 for those without."""
    net, (words, context, place) = _named(model.weights), _in_a_row(docs)
    logs, paths = np.zeros(len(words)), Paths(model.tree, words)
    for k in range(0, len(words), SCORED_AT_A_TIME):
        part = slice(k, k + SCORED_AT_A_TIME)
        hidden = _hidden(net, _sides(context, place[part]))
        cell, odds, right = paths.odds(net, hidden, part)
        logs[part] = np.bincount(cell // NODE_VECTORS, -np.log1p(np.exp(np.where(right, -odds, odds))), len(hidden))
    return np.bincount(np.repeat(np.arange(len(docs)), [len(doc) for doc in docs]), logs, len(docs))


def score_documents(docs: DataFrame, model: Model, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``n_tokens``, ``log_likelihood`` (the sum over all tokens) and ``mean_log_likelihood`` of every row.

    Null and empty texts have no tokens, a sum of 0 and no mean.
    """
    return _scored(number_words(docs, id, text), model, id)


def train_and_score(docs: DataFrame, id: str = "doc_id", text: str = "text", rounds: int = 2) -> DataFrame:
    """:func:`score_documents` of a corpus under a model trained on it, for which its words are numbered only once."""
    numbered = written(number_words(docs, id, text), "numbered-words")
    return _scored(numbered, fit(first_model(count_words(numbered)), numbered, rounds), id)


def _scored(numbered: DataFrame, model: Model, id: str) -> DataFrame:
    schema = numbered.select(F.col(id).alias("id"), F.lit(0).cast("long").alias("n_tokens"), F.lit(0.0).alias("log_likelihood")).schema

    def of(batches: Iterator[pa.RecordBatch], model=model) -> Iterator[pa.RecordBatch]:
        rank = ranks(model.words)
        for batch in slices(batches):
            found = _numbered(batch, rank)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(t) for t in found], pa.int64()), pa.array(log_likelihoods(model, found), pa.float64())],
                                             ["id", "n_tokens", "log_likelihood"])
    return (numbered.mapInArrow(of, schema)
            .withColumn("mean_log_likelihood", F.when(F.col("n_tokens") > 0, F.col("log_likelihood") / F.col("n_tokens"))).withColumnRenamed("id", id))
