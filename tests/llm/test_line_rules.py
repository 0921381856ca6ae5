import random
import re
from collections import Counter

from tests.llm.rows import ODD_TEXTS, documents, prose
from tourwise.llm import line_rules


def by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    often = Counter(windows)
    covered = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    n = len(words)
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), n < 50 or 100 * len(covered) > 50 * n)


def test_statistics_match_a_plain_count(spark):
    texts = [*ODD_TEXTS, prose(300, 1, 6), prose(200, 2, 12), prose(90, 3), "# a | b\n# a | b\n" + prose(60, 4)]
    found = line_rules.apply_line_rules(documents(spark, texts)).select("doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert {row[0]: tuple(row[1:]) for row in found.collect()} == {k: by_hand(t) for k, t in enumerate(texts)}


def test_frequent_lines_go_and_depleted_documents_with_them(spark):
    menu = "Home 1 About us and our many partners\n"
    texts = [menu.replace("1", str(k % 10)) + prose(80, k) for k in range(30)]
    copies = [prose(100, 1000)] * 40
    near = [f"{prose(100, 2000)} edited {k}" for k in range(40)]
    footers = "\n".join(f"footer number {'abcdefghij'[k]} " + prose(11, 77 + k).replace("\n", " ") for k in range(10)) + "\n"
    depleted = [footers + prose(12, 3000 + k) for k in range(30)]
    carriers = [footers + prose(900, 4000 + k) for k in range(60)]
    docs = documents(spark, texts + copies + near + depleted + carriers)
    cleaned = {row.doc_id: row.text for row in line_rules.keep_good(docs).collect()}
    judged = {row.doc.doc_id: row for row in line_rules.apply_line_rules(docs).collect()}
    assert all(judged[k].kept and "About" not in cleaned[k] for k in range(30))
    assert all(judged[k].kept and cleaned[k] == docs_text for k, docs_text in enumerate(copies + near, 30)), "copies aren't boilerplate"
    assert not any(judged[k].kept for k in range(110, 140)) and all(judged[k].kept for k in range(140, 200))
    kept = line_rules.keep_good(docs)
    assert kept.columns == docs.columns and kept.count() == 170
    assert all(row.n_chars == len(row.text) for row in kept.collect())


def test_null_hosts_and_empty_tables(spark):
    docs = documents(spark, [prose(80, k) for k in range(3)], [None, 1, 1], [None, None, "host"])
    assert line_rules.keep_good(docs).count() == 3
    assert line_rules.keep_good(docs.limit(0)).count() == 0


def judged(spark, texts):
    return {row.doc.doc_id: row for row in line_rules.apply_line_rules(documents(spark, texts)).collect()}


def test_a_host_of_depleted_pages_only(spark):
    """Nine tenths of every page are the same lines."""
    footer = prose(240, 1) + "\n"
    found = judged(spark, [footer + prose(26, 100 + k) for k in range(60)])
    assert all(len(row.frequent) == 10 and not row.kept for row in found.values())


def test_pages_with_next_to_nothing_of_their_own(spark):
    """A footer of 960 words; own text decides, not its share of the page."""
    footer = prose(960, 1) + "\n"
    for own in (36, 60):
        found = judged(spark, [footer + prose(own, 100 + k) for k in range(60)])
        assert all(len(row.frequent) == 40 and not row.kept for row in found.values())


def test_copies_of_one_page_do_not_hide_a_footer(spark):
    footer = "Imprint and terms of our little shop\n"
    found = judged(spark, [footer + prose(80, k) for k in range(50)] + [footer + prose(80, 0)] * 2000)
    assert all(len(row.frequent) == 1 and row.kept for row in found.values())


def test_the_limit_does_not_rise_with_the_host(spark):
    note = "Printed under the licence of the town\n"
    found = judged(spark, [note * (k < 12) + prose(60, k) for k in range(2000)])
    assert [len(found[k].frequent) for k in range(14)] == [1] * 12 + [0] * 2


def test_copies_edited_in_different_places_are_one_document(spark):
    r = random.Random(5)
    words = prose(400, 9).split(" ")
    copies = [" ".join("edit" + str(r.random()) if r.random() < 0.01 and "\n" not in w else w for w in words) for _ in range(500)]
    assert not any(row.frequent for row in judged(spark, copies).values())


def test_a_repeated_frequent_line_counts_each_time(spark):
    note = "Printed under the licence of the town"
    own = [prose(80, k) for k in range(12)]
    found = judged(spark, [f"{note}\n{text}\n\n {note} \n" for text in own] + [prose(80, 50), None, ""])
    chars = lambda text: sum(map(len, text.split("\n")))
    assert all(len(found[k].frequent) == 1 and found[k].left_chars == chars(text) for k, text in enumerate(own))
    assert [(found[k].frequent, found[k].left_chars) for k in (12, 13, 14)] == [([], chars(prose(80, 50))), ([], 0), ([], 0)]


def test_lines_stay_out_of_the_last_join(spark):
    plan = line_rules.apply_line_rules(documents(spark, [prose(80, 1)]))._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() != "Join":
        plan = plan.children().head()
    assert " lines#" not in plan.left().output().mkString(" ")


def test_lines_are_dealt_out_by_document_once(spark, monkeypatch):
    plans, write = {}, line_rules.written

    def noted(frame, purpose):
        plans[purpose] = frame._jdf.queryExecution().executedPlan().toString()
        return write(frame, purpose)
    monkeypatch.setattr(line_rules, "written", noted)
    line_rules.apply_line_rules(documents(spark, [prose(80, 1)] * 2))
    assert plans["copies"].count("Exchange hashpartitioning(row") == 1
