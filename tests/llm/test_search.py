import math
import random
import re
from collections import Counter

import numpy as np

from saltmarsh.llm import search
from tests.llm.corpus import frame, odd_rows, words

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def ranked_by_hand(docs, items, best=10):
    counted = [(i, Counter(terms_of(t))) for i, t in docs if terms_of(t)]
    n, total = len(counted), sum(sum(c.values()) for _, c in counted)
    holders = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, c in counted:
            m = 25 + (75 * sum(c.values()) * n) // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 8 * m))
                for t in terms_of(text)
                if t in c
            )
            if score > 0:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:best], 1)]
    return out


def asked(spark, items):
    return spark.createDataFrame(items, "item_id int, text string")


def rows(df):
    return sorted(tuple(r) for r in df.select("item_id", "rank", "doc_id", "score").collect())


def test_ranks_as_a_full_comparison_does(spark, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_DOCUMENTS", 37)
    rng = random.Random(3)
    docs = [(i, words(rng.choice([3, 20, 80]), i, vocabulary=60) + " common" * rng.randrange(3)) for i in range(400)]
    items = [(i, words(rng.choice([1, 5, 40]), 1000 + i, vocabulary=60) + " Common common") for i in range(12)]
    found = search.rank_documents(frame(spark, [(i, t, None, None, None) for i, t in docs]), asked(spark, items))
    assert rows(found) == ranked_by_hand(docs, items)


def test_null_empty_and_repeated_rows(spark):
    docs = odd_rows()
    items = [(1, "ÜNÏ çödé One"), (2, None), (3, " .,"), (4, words(300, 1)), (5, "nowhere-to-be-found")]
    expected = ranked_by_hand([r[:2] for r in docs], items)
    assert rows(search.rank_documents(frame(spark, docs), asked(spark, items))) == expected
    assert rows(search.rank_documents(frame(spark, []), asked(spark, items))) == []
    assert rows(search.rank_documents(frame(spark, docs), asked(spark, []))) == []


def test_items_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(search, "QUERIES", 4)
    docs = [(i, words(30, i, vocabulary=50)) for i in range(60)]
    items = [(i, words(6, 500 + i, vocabulary=50)) for i in range(15)]
    found = search.rank_documents(frame(spark, [(i, t, None, None, None) for i, t in docs]), asked(spark, items))
    assert rows(found) == ranked_by_hand(docs, items)


def test_a_block_returns_all_that_can_reach_the_wanted_score():
    rng = np.random.default_rng(5)
    for least in (0, 50, 200, 400, 10_000):
        lists = []
        for size in (1, 3, 10, 60, 90, 100):
            places = np.sort(rng.choice(100, size, replace=False))
            lists.append((int(rng.integers(1, 9)), places, rng.integers(1, 20, size)))
        scores = np.zeros(100, np.int64)
        for weight, places, parts in lists:
            scores[places] += weight * parts
        found, score = search.best_of_block(lists, 100, least)
        wanted = np.flatnonzero(scores >= max(least, 1))
        assert found.tolist() == wanted.tolist() and score.tolist() == scores[wanted].tolist()
