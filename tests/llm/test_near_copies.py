from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pytest

from cardwatch.llm import near_copies
from cardwatch.llm.words import slices
from tests.llm.helpers import ODD_TEXTS, documents, prose


def edited(text, every):
    words = text.split()
    return " ".join("changed" if i % every == every - 1 else w for i, w in enumerate(words))


def bag(text):
    words = (text or "").split()
    return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4)) if len(words) > 4 else Counter([tuple(words)] if words else [])


def plain_similarity(a, b):
    a, b = bag(a), bag(b)
    return sum((a & b).values()) / max(sum((a | b).values()), 1)


def part(texts):
    return next(slices(pa.array(texts, pa.string())))[2]


def test_similarity_and_its_estimate():
    a = [prose(i, 300, 40) for i in range(30)] + ["w " * 50, "short text", "", None]
    b = [edited(t, 10 + 7 * i) for i, t in enumerate(a[:30])] + ["w " * 70, "short text", "", "x"]
    exact = near_copies.similarities(part(a), part(b))
    assert all(abs(x - plain_similarity(s, t)) < 1e-9 for x, s, t in zip(exact, a, b))
    agree = (near_copies.signatures(part(a), 2000) == near_copies.signatures(part(b), 2000)).mean(1)
    assert all(abs(x - y) < 0.06 for x, y in zip(agree[:32], exact[:32]))


def test_classes_equal_all_pairs(spark):
    texts = [prose(i, 200) for i in range(25)]
    texts += [edited(texts[i % 5], 50 + i) for i in range(60)] + [texts[7]] * 9 + ODD_TEXTS
    root = list(range(len(texts)))

    def find(i):
        return i if root[i] == i else find(root[i])

    for i, a in enumerate(texts):
        for j in range(i):
            if (a or "") == (texts[j] or "") or plain_similarity(a, texts[j]) >= 0.8:
                x, y = sorted((find(i), find(j)))
                root[y] = x
    docs = documents(spark, texts)
    kept = near_copies.drop_near_copies(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(find(i) for i in ids) == sorted({find(i) for i in range(len(texts))})
    assert near_copies.drop_near_copies(docs.limit(0)).count() == 0


def lightly_edited(text, seed, n=6):
    """``text`` with ``n`` words far apart replaced by words found nowhere else."""
    words = text.split()
    for k in range(n):
        words[k * len(words) // n + 5 + (seed * (2 * k + 7) + seed // 7) % (len(words) // n - 10)] = f"new{seed}x{k}"
    return " ".join(words)


def test_copies_that_resemble_only_their_original_are_joined(spark):
    # The original and its edited copies are made up for the test.
    original = prose(1, 300)
    copies = [lightly_edited(original, i) for i in range(600)]
    assert all(plain_similarity(original, c) >= 0.8 for c in copies)
    assert sum(plain_similarity(copies[0], c) >= 0.8 for c in copies[1:]) < 60
    assert near_copies.drop_near_copies(documents(spark, [*copies, original])).count() == 1


@pytest.mark.parametrize("block", [4, 256])
def test_every_pair_of_a_bucket_is_compared(spark, monkeypatch, block):
    # Several originals that resemble each other too little, made up for the test.
    monkeypatch.setattr(near_copies, "BLOCK", block)
    base = prose(2, 300)
    texts = [lightly_edited(lightly_edited(base, 1000 + i % 12, 9), i, 3) for i in range(72)]
    root = list(range(len(texts)))
    for i, a in enumerate(texts):
        for j in range(i):
            if root[i] != root[j] and plain_similarity(a, texts[j]) >= 0.8:
                root = [min(root[i], root[j]) if r in (root[i], root[j]) else r for r in root]
    assert len(set(root)) > 5
    assert near_copies.drop_near_copies(documents(spark, texts)).count() == len(set(root))


def test_similarities_of_all_pairs():
    texts = [*(edited(prose(3, 90, 20), 9 + i) for i in range(12)), "w " * 50, "w " * 70, *ODD_TEXTS]
    found = near_copies.all_similarities(pa.array(texts, pa.string()))
    assert all(abs(found[i, j] - plain_similarity(a, b)) < 1e-9 for i, a in enumerate(texts) for j, b in enumerate(texts) if i != j)


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(f"{i:02}", f"{i + 1:02}") for i in range(40) if i != 20], "a string, b string")
    found = {r.content: r.root for r in near_copies.components(links).collect()}
    assert found == {f"{i:02}": "00" if i <= 20 else "21" for i in range(41)}
