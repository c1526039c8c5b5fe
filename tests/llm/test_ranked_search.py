import collections
import math
import random
import re

import pytest

from sitelens.llm import ranked_search

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms_of(text):
    return [t.translate(LOWER) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def expected(docs, items, most):
    """Score every document for every item by the formula."""
    counts = [(key, collections.Counter(terms_of(text))) for key, text in docs]
    counts = [(key, c) for key, c in counts if c]
    n_docs, n_words = len(counts), sum(sum(c.values()) for _, c in counts)
    holding = collections.Counter(t for _, c in counts for t in c)
    queries = collections.defaultdict(set)
    for key, text in items:
        queries[key].update(terms_of(text))
    found = []
    for item, terms in queries.items():
        scored = []
        for key, c in counts:
            length = 50 + (50 * sum(c.values()) * n_docs) // n_words
            score = 0
            for t in terms & c.keys():
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                score += weight * ((10**9 * c[t]) // (1000 * c[t] + 20 * length))
            if score > 0:
                scored.append((-score, key is None, key))
        if item is not None:
            found += [(item, rank, key, -score) for rank, (score, _, key) in enumerate(sorted(scored, key=lambda s: s[:2] + (s[2] or 0,))[:most], 1)]
    return sorted(found, key=str)


def check(spark, docs, items, most=50):
    frame = spark.createDataFrame([(k, t, "x", 1, 2) for k, t in docs], "doc_id long, text string, item string, rank int, score int").repartition(3)
    table = spark.createDataFrame([(k, t, "y") for k, t in items], "item_id long, text string, id string")
    found = ranked_search.rank_documents(frame, table, most=most)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == expected(docs, items, most)


@pytest.mark.parametrize("most", [1, 7, 50])
def test_ranking_matches_scoring_every_document(spark, monkeypatch, most):
    monkeypatch.setattr(ranked_search, "BLOCK", 37)
    monkeypatch.setattr(ranked_search, "STEP", 5)
    monkeypatch.setattr(ranked_search, "TERMS", 150)
    rng = random.Random(most)
    words = [f"w{k}" for k in range(300)]
    weights = [1 / (k + 1) for k in range(300)]
    docs = [(k, " ".join(rng.choices(words, weights, k=rng.choice([1, 5, 40, 300])))) for k in range(400)]
    docs += [(1000 + k, docs[5][1]) for k in range(60)]  # equal scores, ranked by id
    items = [(k, " ".join(rng.choices(words, weights, k=rng.choice([1, 3, 30, 120])))) for k in range(25)]
    check(spark, docs, items, most)


def test_ranking_of_odd_rows(spark):
    docs = [(1, None), (2, ""), (3, "!? ..."), (4, "Été ÉTÉ été 漢字 a-b"), (4, "alpha beta"), (None, "alpha beta"), (5, "ALPHA beta"), (6, "alpha " * 5000 + "gamma"), (7, "delta"), (8, "delta x1")]
    items = [(1, "Alpha BETA"), (2, None), (3, ""), (4, "absent"), (None, "alpha"), (5, "gamma"), (5, "été"), (6, "alpha alpha alpha"), (6, "alpha alpha alpha")]
    check(spark, docs, items)


def test_ranking_of_empty_tables(spark):
    docs, items = [(1, "one two")], [(1, "one")]
    check(spark, [], items)
    check(spark, docs, [])
    check(spark, [(1, None)], items)
    check(spark, docs * 2, items)  # a term that all documents hold weighs nothing
