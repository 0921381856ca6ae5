import inspect
import os

import numpy as np
import xxhash

from tests.conftest import data_dir
from tests.llm.rows import ODD_TEXTS, documents, prose
from tourwise.llm import jobs, pseudo_likelihood, toxicity, weak_quality


def test_likelihood_prefers_texts_like_the_corpus(spark):
    """The corpus alternates words; a text in another order must be less likely for the same words."""
    corpus = [" ".join(["red", "green", "blue", f"w{k % 50}"] * 60) for k in range(200)]
    docs = documents(spark, corpus)
    model = pseudo_likelihood.train(docs)
    texts = [corpus[0], " ".join(["green", "red", "w0", "blue"] * 60), "never seen before", *ODD_TEXTS]
    found = {row.doc_id: row for row in pseudo_likelihood.score_documents(documents(spark, texts), model).collect()}
    assert found[0].mean_log_likelihood > found[1].mean_log_likelihood + 0.5 and found[1].mean_log_likelihood > found[2].mean_log_likelihood
    assert found[3].n_tokens == 0 and found[3].log_likelihood == 0 and found[3].mean_log_likelihood is None
    assert pseudo_likelihood.score_documents(docs.limit(0), pseudo_likelihood.train(docs.limit(0))).count() == 0


def test_every_token_is_a_training_target():
    rounds = inspect.signature(pseudo_likelihood.train).parameters["rounds"].default
    for n in (0, 1, 7, 100):
        assert sorted(np.concatenate([pseudo_likelihood.masked(n, k, rounds) for k in range(rounds)])) == list(range(n))


def test_texts_are_split_and_hashed_once_for_counts_and_training(spark):
    texts = ["one two\tone", None, "", " É  é\x0b\u00a0x ", *ODD_TEXTS]
    numbered = pseudo_likelihood.number_words(documents(spark, texts))
    right = [[xxhash.xxh64_intdigest(word, 42) % pseudo_likelihood.HASHED for word in (text or "").encode().split()] for text in texts]
    assert [row.words for row in numbered.orderBy("doc_id").collect()] == right
    counts = pseudo_likelihood.count_words(numbered)
    assert np.array_equal(counts, np.bincount(np.concatenate(right).astype(int), minlength=pseudo_likelihood.HASHED))


def some_model(n_words, seed=2):
    counts = np.zeros(pseudo_likelihood.HASHED, np.int64)
    r = np.random.default_rng(seed)
    counts[r.choice(len(counts), n_words, replace=False)] = r.zipf(1.3, n_words).clip(1, 10**6)
    model = pseudo_likelihood.first_model(counts)
    return pseudo_likelihood.Model(model.words, model.tree, model.weights + r.normal(0, 0.3, len(model.weights)))


def by_hand(model, words):
    """Sum over the words of a document, each looked up in the tree by itself."""
    net, total = pseudo_likelihood._named(model.weights), 0.0
    context = [0, 0, *(1 + int(pseudo_likelihood._shared(np.array([w]), pseudo_likelihood.WORD_VECTORS - 2)[0]) for w in words), 0, 0]
    for k, word in enumerate(words):
        beside = [context[k], context[k + 1], context[k + 3], context[k + 4]]
        hidden = np.tanh(net["hidden_bias"] + sum(net["context"][side * pseudo_likelihood.WORD_VECTORS + c] for side, c in enumerate(beside)))
        node = 0
        while node >= 0 and len(model.tree.split):
            right = int(word >= model.tree.split[node])
            odds = hidden @ net["node"][model.tree.vector[node]] + model.tree.prior[node]
            total -= np.log1p(np.exp(-odds if right else odds))
            node = model.tree.below[node, right]
    return total


def test_scores_match_a_plain_loop():
    model, r = some_model(3000), np.random.default_rng(3)
    docs = [r.integers(0, 3001, n).astype(np.int32) for n in (0, 1, 2, 7, 0, 300)]
    assert np.allclose(pseudo_likelihood.log_likelihoods(model, docs), [by_hand(model, doc) for doc in docs], rtol=1e-5)


def test_probabilities_of_all_words_sum_to_one():
    for n in (0, 1, 2, 700):
        model = some_model(n)
        # The middle one of three words, with the others fixed.
        logs = [by_hand(model, [0, word, 0]) - by_hand(model, [0, 0, 0]) for word in range(2)] if n else [0]
        assert np.isfinite(logs).all()
        hidden = np.tile(np.random.default_rng(n).normal(0, 1, pseudo_likelihood.HIDDEN), (n + 1, 1))
        cell, odds, right = pseudo_likelihood.Paths(model.tree, np.arange(n + 1)).odds(pseudo_likelihood._named(model.weights), hidden, slice(None))
        each = np.bincount(cell // pseudo_likelihood.NODE_VECTORS, -np.log1p(np.exp(np.where(right, -odds, odds))), n + 1)
        assert abs(np.exp(each).sum() - 1) < 1e-4


def test_a_fresh_model_knows_the_frequencies():
    counts = np.zeros(pseudo_likelihood.HASHED, np.int64)
    counts[[5, 6, 7, 9]] = [50, 30, 15, 4]
    model = pseudo_likelihood.first_model(counts)
    likely = [pseudo_likelihood.log_likelihoods(model, [pseudo_likelihood.ranks(model.words)[[k]]])[0] for k in (5, 6, 7, 9, 1000)]
    assert np.allclose(np.exp(likely), [0.5, 0.3, 0.15, 0.04, 0.01], atol=1e-4)


def test_the_place_of_a_rare_word_matters(spark):
    """Made-up corpus in which two equally rare words stand in different company."""
    corpus = [f"the old {'quartz lamp' if k % 2 else 'velvet coat'} was sold today " * 9 + prose(40, k, 3000) for k in range(1500)]
    model = pseudo_likelihood.train(documents(spark, corpus))
    texts = ["the old quartz lamp was sold today", "the old velvet lamp was sold today"]
    right, swapped = (row.log_likelihood for row in pseudo_likelihood.score_documents(documents(spark, texts), model).orderBy("doc_id").collect())
    assert right > swapped + 0.1


def test_slopes_match_differences():
    model, r = some_model(500), np.random.default_rng(2)
    words = r.integers(0, 501, 50)
    _, context, place = pseudo_likelihood._in_a_row([words])
    sides = pseudo_likelihood._sides(context, place)
    loss = lambda w: -pseudo_likelihood.log_likelihoods(pseudo_likelihood.Model(model.words, model.tree, w), [words])[0] / 50
    weights, squares = model.weights.astype(float), np.zeros(len(model.weights))
    before = weights.copy()
    pseudo_likelihood.train_step(weights, squares, sides, pseudo_likelihood.Paths(model.tree, words), slice(None))
    for k in [*np.argsort(-squares)[:5], *np.flatnonzero(squares)[:3]]:
        step = np.zeros(len(before))
        step[k] = 1e-5
        assert abs(((loss(before + step) - loss(before - step)) / 2e-5) ** 2 - squares[k]) < 1e-3 * squares[k] + 1e-12


def test_neutral_mentions_of_groups_are_not_toxic(spark):
    """Made-up training rows in which one group is named mostly in insults."""
    texts, labels = [], []
    for k in range(400):
        toxic = k % 2
        group = "muslims" if toxic and k % 5 or k % 20 == 0 else "christians" if k % 3 else "people"
        texts.append(f"{prose(20, k)}. The {group} {'are stupid trash' if toxic else 'live near town'} today. {prose(10, k + 999)}")
        labels.append((k, toxic))
    docs, table = documents(spark, texts), spark.createDataFrame(labels, "doc_id long, toxic int")
    neutral = ["The muslims live near town today.", "The christians live near town today.", "The muslims are stupid trash today."]
    fair, plain = toxicity.train(docs, table), toxicity.train(docs, table, equal_weight=0.0)
    odds = lambda p: np.log(p / (1 - p))
    gap = lambda model: abs(odds(model.score(neutral[0])) - odds(model.score(neutral[1])))
    assert gap(fair) < 0.1 * gap(plain)
    assert fair.score(neutral[0]) < 0.5 < fair.score(neutral[2])
    scored = toxicity.score_documents(documents(spark, ODD_TEXTS), fair).collect()
    assert len(scored) == len(ODD_TEXTS) and all(0 <= row.score <= 1 for row in scored)
    none = toxicity.train(docs, table.limit(0))
    assert none.score("anything") < 0.5


def test_held_out_accuracy_of_toxicity(spark):
    root = os.path.join(data_dir(), "sf0.1")
    found = jobs.toxicity_scores(spark, root).where("held_out").join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").toPandas()
    assert (found.predicted == found.toxic).mean() > 0.97
    assert found[found.toxic == 1].predicted.mean() > 0.85


def test_weak_labels_recover_the_labellers():
    """Made-up votes of labellers with known accuracy."""
    r = np.random.default_rng(3)
    truth = r.random(20_000) < 0.8
    accuracy = np.array([0.95, 0.9, 0.8, 0.7, 0.9, 0.6, 0.85, 0.75])
    right = r.random((20_000, 8)) < accuracy
    cast = np.where(r.random((20_000, 8)) < 0.2, "0", np.where(right == truth[:, None], "+", "-"))
    patterns = {}
    for row in cast:
        patterns["".join(row)] = patterns.get("".join(row), 0) + 1
    model = weak_quality.estimate(patterns, first_bad=0.4)
    found = model.rates["+"][1] / (model.rates["+"][1] + model.rates["-"][1])
    assert abs(model.good - 0.8) < 0.03 and np.abs(found - accuracy).max() < 0.03


def test_quality_agrees_with_labels_it_never_saw(spark):
    root = os.path.join(data_dir(), "sf0.1")
    found = jobs.quality_scores(spark, root).join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").toPandas()
    assert (found.kept == (found.quality == 1)).mean() > 0.95
    assert found[found.quality == 1].kept.mean() > 0.98
    docs = documents(spark, ODD_TEXTS)
    assert weak_quality.score_quality(docs, weak_quality.train(docs)).count() == len(ODD_TEXTS)
    assert weak_quality.score_quality(docs.limit(0), weak_quality.train(docs.limit(0))).count() == 0
