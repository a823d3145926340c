from __future__ import annotations

from cardwatch.llm import repeats
from tests.llm.helpers import ODD_TEXTS, documents, prose


def plain_removal(texts):
    """Every 100-byte string in order; those seen before cover what goes."""
    seen, found = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for s in range(len(data) - 99):
            string = data[s : s + 100]
            if string in seen:
                gone[s : s + 100] = b"\x01" * 100
            seen.add(string)
        runs = len([x for x in bytes(gone).split(b"\x00") if x])
        found[i] = (len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone) if not g))
    return found


def test_removal_equals_a_plain_search(spark):
    shared = [prose(900 + i, 12 + 3 * i) for i in range(12)]
    texts = [
        *(t for t in ODD_TEXTS if len(t or "") < 9999), "x" * 700, "ab" * 200, "é" * 90,
        *(f"{prose(i, 30)} {shared[i % 12]} {prose(i + 500, i)} {shared[i * 5 % 12][i % 9:]}" for i in range(80)),
        prose(1, 30) + prose(1, 30), shared[11][:99], shared[11][:100], shared[11][3:110],
    ]
    texts += texts[20:30]
    rows = repeats.remove_repeats(documents(spark, texts).repartition(5)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows} == plain_removal(texts)


def test_odd_tables(spark):
    docs = documents(spark, [prose(1, 60)])
    assert repeats.remove_repeats(docs.limit(0)).count() == 0
    nameless = docs.selectExpr("CAST(NULL AS LONG) AS doc_id", "text").union(docs.select("doc_id", "text")).union(docs.select("doc_id", "text"))
    rows = sorted((r.doc_id is not None, r.n_removed) for r in repeats.remove_repeats(nameless).collect())
    size = len(prose(1, 60))
    assert rows == [(False, 0), (True, size), (True, size)]


def test_many_texts_without_an_id(spark):
    texts = [f"{prose(i, 20)} {prose(7000 + i % 50, 40)} {prose(i, 9)}" for i in range(1000)]
    docs = documents(spark, texts)
    nameless = repeats.remove_repeats(docs.selectExpr("CAST(NULL AS LONG) AS doc_id", "text"))
    # Which text comes first depends on a hash, but every shared passage stays exactly once.
    passages = {prose(7000 + k, 40).encode() for k in range(50)}
    kept = [bytes(r.kept) for r in nameless.collect()]
    assert len(kept) == 1000
    assert all(sum(p in k for k in kept) == 1 for p in passages)
