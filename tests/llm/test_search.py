"""The ranked search against scoring every document by the formula."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from cardwatch.llm import search
from tests.llm.helpers import ODD_TEXTS, documents, prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def split(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(texts, items, k=10):
    docs = {i: Counter(split(t)) for i, t in texts.items() if split(t)}
    n, total = len(docs), sum(c.total() for c in docs.values())
    df = Counter(t for c in docs.values() for t in c)
    out = []
    for item, text in items.items():
        scores = []
        for doc, held in docs.items():
            m = 25 + (75 * held.total() * n) // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * ((10**9 * held[t]) // (1000 * held[t] + 8 * m))
                for t in split(text) if t in held
            )
            scores.append((-score, doc))
        out += [(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(scores)[:k], 1) if s < 0]
    return sorted(out)


def run(spark, texts, items, **options):
    queries = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = search.search_documents(documents(spark, texts).repartition(3), queries, **options)
    return sorted(map(tuple, found.collect()))


@pytest.mark.parametrize("postings", [2_000, 3_000_000])
def test_equals_scoring_every_document(spark, postings):
    draw = random.Random(5)
    common = "the of and to in".split()
    texts = []
    for i in range(2500):  # common words in most texts, rare ones in few, many equal texts
        words = prose(i % 900, 5 + i % 60, vocabulary=3000).split() + draw.choices(common, k=draw.randrange(20))
        draw.shuffle(words)
        texts.append(" ".join(words) if i % 7 else f"The {words[0].upper()}-of")
    items = {i: f"{prose(i, 6, vocabulary=3000)} the of The {'and to ' * (i % 3)}" for i in range(12)}
    items |= {90: "the of and", 91: "The", 92: "unheard", 93: None, 94: " - "}
    assert run(spark, texts, items, postings=postings, block=10) == plain(dict(enumerate(texts)), items)


def test_skipping_never_changes_a_result():
    """Small windows and blocks of documents, where most of them can be skipped."""
    import numpy as np

    draw = np.random.default_rng(1)
    search_window, search.WINDOW = search.WINDOW, 8
    try:
        for _ in range(60):
            docs, vocabulary = int(draw.integers(1, 200)), 12
            held = [np.flatnonzero(draw.random(vocabulary) < draw.random() * np.linspace(0.02, 1, vocabulary)) for _ in range(docs)]
            ends = np.concatenate([[0], np.cumsum([len(h) for h in held])])
            flat, n = np.concatenate(held), draw.integers(1, 300, docs)
            times = draw.integers(1, 5, len(flat))
            block = search.Block(n, ends, flat, times, docs, int(n.sum()), vocabulary)
            query = search.Query(0, np.arange(vocabulary), draw.integers(0, 4, vocabulary) * 1000)
            m = 25 + 75 * n * docs // int(n.sum())
            scores = np.zeros(docs, np.int64)
            for d in range(docs):
                tf = times[ends[d] : ends[d + 1]]
                scores[d] = (query.weights[held[d]] * (10**9 * tf // (1000 * tf + 8 * m[d]))).sum()
            least = max(1, int(np.sort(scores)[-min(10, docs)]))
            found, score = block.search(query, 10)
            assert found.tolist() == np.flatnonzero(scores >= least).tolist()
            assert score.tolist() == scores[scores >= least].tolist()
    finally:
        search.WINDOW = search_window


def test_odd_rows(spark):
    items = {1: "same words here", 2: "日本", 3: "É é a", 4: "x" * 70_000}
    assert run(spark, ODD_TEXTS, items) == plain(dict(enumerate(ODD_TEXTS)), items)
    assert run(spark, [None, ""], items) == []
    assert run(spark, ODD_TEXTS, {1: None}) == []
    queries = spark.createDataFrame([(1, "a"), (1, "a"), (None, "here")], "item_id long, text string")
    docs = documents(spark, ["a here", "a", "b"])
    assert search.search_documents(docs, queries).where("item_id = 1").count() == 2
    assert search.search_documents(docs, queries.limit(0)).count() == 0
