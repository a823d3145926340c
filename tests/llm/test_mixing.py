from __future__ import annotations

from collections import defaultdict

import pytest

from cardwatch.llm import mixing
from tests.llm.helpers import ODD_TEXTS, documents, prose


def test_targets_share_the_total_and_respect_the_limit():
    targets = mixing.share_out({"b": 100, "a": 100, None: 10, "c": 1000})
    assert sum(targets.values()) == pytest.approx(1210)
    assert all(targets[s] <= 3 * n + 1e-9 for s, n in {"a": 100, "b": 100, None: 10, "c": 1000}.items())


def test_taken_words_come_near_the_targets(spark):
    texts = [prose(i, 5 + i * 7 % 90) for i in range(900)]
    source = ["big" if i % 3 else f"s{i % 4}" for i in range(900)]
    sizes = mixing.word_sizes(documents(spark, texts, source=source))
    rows = mixing.expected_copies(sizes).collect()
    assert len(rows) == 900
    taken, target = defaultdict(int), {}
    for r in rows:
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
        assert 0 <= r.copies <= 3
    assert all(abs(taken[s] - target[s]) < 200 for s in target)
    assert sorted(rows) == sorted(mixing.expected_copies(sizes.repartition(5)).collect())


def test_odd_rows(spark):
    docs = documents(spark, ODD_TEXTS, source=[None, "a", "b"] * 3 + [None, "c"])
    assert mixing.expected_copies(mixing.word_sizes(docs)).count() == len(ODD_TEXTS)
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert {r.text for r in mixed.collect()} <= set(ODD_TEXTS)
    assert mixing.mix_documents(docs.limit(0)).count() == 0


def test_repeated_rows_count_as_often_as_they_occur(spark):
    unique = documents(spark, ["one two three"] * 500, source=["a"] * 500)
    repeated = documents(spark, ["one two three"] * 10, source=["b"] * 10).crossJoin(spark.range(50).select())
    mixed = mixing.mix_documents(unique.unionByName(repeated)).groupBy("source").count().collect()
    taken = {r["source"]: r["count"] for r in mixed}
    assert abs(taken["a"] - 333) <= 2 and abs(taken["b"] - 667) <= 50
