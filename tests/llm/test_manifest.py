"""The manifest against a plain recursive tree over lists."""

from __future__ import annotations

import zlib
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cardwatch.llm import manifest
from cardwatch.llm.tables import run_folder
from tests.llm.helpers import ODD_TEXTS, documents


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def grow(nodes):
    """Levels of the tree over ``nodes``, the root last."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i : i + 16]) for i in range(0, len(levels[-1]), 16)])
    return levels


def siblings(levels, i):
    out = []
    for level in levels[:-1]:
        first = i // 16 * 16
        out += [d for k, d in enumerate(level[first : first + 16], first) if k != i]
        i //= 16
    return out


def plain(rows):
    """Expected result per document id, which must be unique."""
    groups = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id is not None, r.doc_id)):
        groups[r.source].append(r)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [grow([leaf((r.doc_id, r.source, r.lang, r.n_chars, r.text)) for r in groups[s]]) for s in names]
    top = grow([t[-1][0] for t in trees])
    out = {}
    for k, (s, tree) in enumerate(zip(names, trees, strict=True)):
        for i, r in enumerate(groups[s]):
            proof = digest(*siblings(tree, i), *siblings(top, k))
            changed = r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 5 == 0 and r.text is not None
            changed = changed and any("A" <= c <= "Z" for c in r.text)
            out[r.doc_id] = (tree[0][i], tree[-1][0], top[-1][0], proof, not changed)
    return out


def audit(spark, docs):
    folder = run_folder(spark, "manifest-test")
    manifest.build_manifest(manifest.tampered_leaves(docs), folder)
    return manifest.climb(spark, folder, "found").withColumn("proof", F.sha2("siblings", 256)).collect()


@pytest.mark.parametrize("sources", [["web"], ["web", None, "é", "Z"], [None, *(f"host{i}" for i in range(40))]])
def test_every_leaf_matches_the_plain_tree(spark, sources):
    # Half of the rows come from one source; the last source has one row only.
    texts = [f"Text {i} É" if i % 3 else f"text {i}" for i in range(600)]
    source = [sources[0] if i % 2 else sources[i % (len(sources) - 1 or 1)] for i in range(599)] + [sources[-1]]
    docs = documents(spark, texts, source=source).repartition(5)
    expected, got = plain(docs.collect()), audit(spark, docs)
    assert len(got) == 600
    for r in got:
        assert (r.leaf, r.subroot, r.root, r.proof, r.folded_root == r.root) == expected[r.doc_id]


def test_odd_rows(spark):
    docs = documents(spark, ODD_TEXTS, source=[None, "a", "b"] * 3 + [None, "c"])
    expected = plain(docs.collect())
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof, r.folded_root == r.root) for r in audit(spark, docs)} == expected
    assert audit(spark, docs.limit(0)) == []
    (one,) = audit(spark, docs.limit(1))
    assert one.leaf == one.subroot == one.root == one.folded_root and one.siblings == ""


def test_repeated_and_missing_ids_are_leaves_of_their_own(spark):
    docs = documents(spark, ["A b"] * 20 + ["c"] * 30).withColumn("doc_id", F.when(F.col("doc_id") % 2 == 0, F.lit(0)))
    got = audit(spark, docs)
    assert len(got) == 50 and len({r.root for r in got}) == 1
    assert sum(r.folded_root != r.root for r in got) == (10 if zlib.crc32(b"0") % 5 == 0 else 0)
