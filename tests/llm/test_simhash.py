import random
import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import functions as F

from tests.llm.rows import ODD_TEXTS, documents, prose
from tourwise.llm import simhash
from tourwise.operators import components


def by_hand(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 4]).encode(), 42) for k in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def classes_by_hand(ids, prints):
    label = {i: i for i in ids}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i
    for i, a in zip(ids, prints):
        for j, b in zip(ids, prints):
            if (a ^ b).bit_count() <= 4 and root(i) != root(j):
                label[max(root(i), root(j))] = min(root(i), root(j))
    return {i: root(i) for i in ids}


def test_classes_match_all_pairs(spark):
    base = [prose(700, k) for k in range(12)]
    edits = [t.replace("whx", f"edited{k}", k % 3) for k, t in enumerate(base * 6)]
    texts = [*ODD_TEXTS, *edits]
    ids = random.Random(3).sample(range(10_000), len(texts))
    found = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.near_duplicates(documents(spark, texts, ids)).collect()}
    prints = [by_hand(t) for t in texts]
    assert [found[i][0] for i in ids] == prints
    assert {i: c for i, (_, c) in found.items()} == classes_by_hand(ids, prints)
    assert len({c for _, c in found.values()}) < len(set(prints)), "some links join different fingerprints"


def test_links_are_whole_in_dense_and_sliced_shards(spark):
    """A third of the fingerprints lie in one dense cluster; shards are cut into slices of 50 rows."""
    r = random.Random(5)
    centre = r.getrandbits(64)
    prints = {r.getrandbits(64) for _ in range(300)} | {centre ^ sum(1 << b for b in r.sample(range(64), r.randint(0, 6))) for _ in range(300)}
    prints |= {p ^ (1 << r.randrange(64)) ^ (1 << r.randrange(64)) for p in r.sample(sorted(prints), 60)}
    prints = sorted(prints)
    nodes = spark.createDataFrame([(k, int(np.uint64(p).astype(np.int64))) for k, p in enumerate(prints)], "node long, fingerprint long")
    links = simhash.near_links(nodes, shard_rows=50, task_rows=2000)
    assert links.count() < 60 * len(prints)
    found = {row.node: row.component for row in components.connected(links).collect()}
    assert {k: found.get(k, k) for k in range(len(prints))} == classes_by_hand(range(len(prints)), prints)


def test_components_of_chains_and_hubs(spark):
    links = [(k, k + 1) for k in range(100, 160)] + [(5, k) for k in range(200, 260)] + [(9, 9), (None, 3), (7, 8), (8, 7)]
    found = {r.node: r.component for r in components.connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 100 for k in range(101, 161)}, **{k: 5 for k in range(200, 260)}, 8: 7}


def test_one_document_of_each_class_stays(spark):
    docs = documents(spark, [prose(80, 1), prose(80, 1), prose(80, 2), prose(80, 2), prose(80, 3), None, ""], [4, 2, 7, 7, None, 8, 9])
    kept = simhash.keep_one_per_class(docs)
    assert kept.columns == docs.columns
    assert sorted(kept.select(F.coalesce("doc_id", F.lit(-1))).toPandas().iloc[:, 0]) == [-1, 2, 7, 8]
    assert simhash.keep_one_per_class(docs.limit(0)).count() == 0


def test_tree_search_finds_every_neighbour():
    r = np.random.default_rng(1)
    bits = np.unique(r.integers(0, 1 << 12, 400).astype(np.uint64))
    tree = np.zeros(len(bits), int)
    items = np.arange(len(bits))
    pairs = {(int(a), int(b)) for x, y in simhash._near(bits, simhash._forest(bits, tree), items, 0 * items, 2) for a, b in zip(x, y)}
    assert pairs == {(a, b) for a in items for b in items if int(bits[a] ^ bits[b]).bit_count() <= 2}
    assert pd.DataFrame(pairs).shape[0] > len(bits)
