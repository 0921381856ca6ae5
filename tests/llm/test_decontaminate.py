import random
import re
from collections import Counter

from tests.llm.rows import ODD_TEXTS, documents, prose
from tourwise.llm import decontaminate, simhash


def shingles(words):
    return Counter(tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4)))


def by_hand(text, item):
    """Largest similarity of an item and any window of the text as long as it."""
    words, item = ([w for w in re.split(r"[\W_]+", (t or "").lower()) if w] for t in (text, item))
    if not words or not item:
        return 0.0
    b = shingles(item)
    return max((sum((a & b).values()) / sum((a | b).values()) for s in range(-len(item) + 1, len(words))
                if words[max(s, 0):s + len(item)] for a in [shingles(words[max(s, 0):s + len(item)])]), default=0.0)


def test_every_item_within_similarity_is_found(spark):
    r = random.Random(2)
    items = [*(prose(n, 50 + n, 60 if n % 2 else 300) for n in (5, 8, 20, 33, 34, 40, 60, 90)), "too short", "", None, "a b c a b c a b c a b c"]
    texts = [*ODD_TEXTS[:12]]
    for k in range(40):
        words = (items[k % 8]).split()
        for _ in range(k // 16):
            words[r.randrange(len(words))] = "edited"
        texts.append(f"{prose(50 + k, k)} {'  '.join(words).upper() if k % 3 else ' '.join(words)}! {prose(30, 900 + k)}")
    texts += [items[5], items[5][:-20], "Too, SHORT.", "x a b c a b c a b c a b c a b c"]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(row.doc.doc_id, row.item_id): row.similarity for row in decontaminate.find_leaks(documents(spark, texts), table).collect()}
    right = {(d, i): s for d, t in enumerate(texts) for i, x in enumerate(items) if (s := by_hand(t, x)) >= 0.8}
    assert found.keys() == right.keys() and len(right) > 20
    assert all(abs(found[k] - right[k]) < 1e-9 for k in right)


def test_leaked_documents_go_and_others_stay(spark):
    item = prose(40, 1)
    docs = documents(spark, [prose(80, 2), prose(50, 3) + " " + item, None, "", prose(80, 2), item], [1, 2, 3, None, 5, None])
    items = spark.createDataFrame([(1, item), (2, None)], "item_id long, text string")
    kept = decontaminate.drop_leaked(docs, items)
    assert kept.columns == docs.columns
    assert sorted(str(row.doc_id) for row in kept.collect()) == ["1", "3", "5", "None"]
    assert decontaminate.drop_leaked(docs.limit(0), items).count() == 0
    assert decontaminate.drop_leaked(docs, items.limit(0)).count() == 6


def test_repeated_rows_items_without_id_and_clashing_names(spark):
    item = prose(40, 1)
    docs = documents(spark, [item, item, prose(80, 2)], [1, 1, 2]).withColumnsRenamed({"score": "leaked", "words": "stays"})
    with_id, without = (spark.createDataFrame([(k, item)], "item_id long, text string") for k in (7, None))
    assert [row.doc.doc_id for row in decontaminate.find_leaks(docs, with_id).collect()] == [1, 1]
    assert decontaminate.find_leaks(docs, without).count() == 0
    for items in (with_id, without):
        assert [row.doc_id for row in decontaminate.drop_leaked(docs, items).collect()] == [2]
    assert sorted(row.doc_id for row in simhash.keep_one_per_class(docs).collect()) == [1, 2]
