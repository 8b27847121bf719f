"""Ranked search against a brute-force version, on texts made up for the test."""

import math
import random
import re

from feedhealth.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(docs, items, most):
    found = [(i, TERM.findall((t or "").translate(LOWER))) for i, t in docs]
    found = [(i, ts) for i, ts in found if ts]
    n_docs, length = len(found), sum(len(ts) for _, ts in found)
    rows = []
    for item, query in set(items):
        scores = []
        asked = TERM.findall((query or "").translate(LOWER))
        for i, ts in found:
            m = 75 + 25 * len(ts) * n_docs // length
            score = 0
            for term in asked:
                df = sum(term in other for _, other in found)
                if tf := ts.count(term):
                    score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (
                        1000000000 * tf // (1000 * tf + 12 * m))
            if score > 0 and i is not None:
                scores.append((-score, i))
        rows += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:most], 1)]
    return sorted(rows)


def test_ranking_equals_brute_force(spark, monkeypatch):
    rng = random.Random(1)
    words = ["a", "A", "été", "Été", "b\x7fc", "the", "THE", "x_y", "3", "日本", "no break", "ab", "b"] + [f"w{k}" for k in range(30)]
    text = lambda n: rng.choice([" ", "  ", ", "]).join(rng.choice(words) for _ in range(n))
    docs = [(k, text(rng.randrange(40))) for k in range(80)]
    docs += [(100, None), (101, ""), (102, "..."), (103, "a a a a"), (104, "a " * 20000), (None, "a w1"), (105, docs[3][1]), (106, docs[3][1])]
    items = [(k, text(8)) for k in range(12)] + [(20, None), (21, "?"), (22, "unseen"), (23, "a a b"), (23, "a a b"), (24, docs[3][1])]
    docs_df = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int")
    items_df = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, rank string")
    for block in (500, 5):
        monkeypatch.setattr(lexical_search, "BLOCK", block)
        got = lexical_search.search(docs_df, items_df, most=6)
        assert sorted(tuple(r) for r in got.select("item_id", "rank", "id", "score").collect()) == brute_force(docs, items, 6)


def test_no_documents_or_items_give_no_rows(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0
