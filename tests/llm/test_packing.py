"""Packed pieces put together again are the ids that the tokenizer gives for the whole text."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cardwatch.llm import packing
from cardwatch.llm.words import slices
from tests.llm.helpers import ODD_TEXTS, documents, prose

HARD = [
    "don't 'sing' it's,'s x's 3'd", "a\n\nb \n c  d\t e", "word  next", "　 あ い", "é è  ñ  x", "12ab34 !?ab", "<|endoftext|> a",
    "日本 語", " lead", "trail ", "\x1c \x1d a\x85 b", "²³ ½ x", "  a", "a" * 3000 + " b", "'", "' s", "Привет мир, 'как' дела", "\x00 a \x7f b",
]


@pytest.fixture(scope="module")
def tokenizer():
    whole = Tokenizer.from_file(packing.default_tokenizer())
    whole.encode_special_tokens = True
    return whole


def same_ids(tokenizer, texts, encoder):
    for low, end, part in slices(pa.array(texts, pa.string())):
        ids, first = encoder.encode(part)
        for i, text in enumerate(texts[low:end]):
            assert ids[first[i] : first[i + 1]].tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], text


def test_ids_equal_those_of_the_whole_text(tokenizer):
    encoder = packing.ChunkTokenizer(packing.default_tokenizer())
    same_ids(tokenizer, HARD + ODD_TEXTS, encoder)
    same_ids(tokenizer, [*HARD[::-1], *(prose(i, 200) for i in range(20))], encoder)  # some chunks are known by now


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab1,.'s \n\t  　é日-²\x1c\x85"), max_size=12), max_size=4))
def test_ids_of_any_text(tokenizer, texts):
    same_ids(tokenizer, texts, packing.ChunkTokenizer(packing.default_tokenizer()))


def test_lengths_are_powers_of_two():
    n = np.array([1, 2, 1023, 1024, 1025, 5000, 7])
    owner, length = packing.binary_pieces(n)
    assert np.bincount(owner, weights=length).tolist() == n.tolist()
    assert all(x & (x - 1) == 0 and x <= 1024 for x in length.tolist())
    assert length[owner == 5].tolist() == [1024] * 4 + [512, 256, 128, 8]


def test_pieces_rebuild_every_document(spark, tokenizer):
    texts = [*ODD_TEXTS, *HARD, *(prose(i, 40 * i) for i in range(30))]
    docs = documents(spark, texts)
    rows = packing.bucketed(packing.token_pieces(docs, ["doc_id", "score"]), ["doc_id", "start"]).collect()
    found = defaultdict(dict)
    for r in rows:
        found[r.doc_id][r.start] = np.frombuffer(r.ids, "<u4").tolist()
        assert len(found[r.doc_id][r.start]) == r.length and r.offset == 0 and r.score == "x"
    for i, text in enumerate(texts):
        ids = [x for _, part in sorted(found[i].items()) for x in part]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    by_id = sorted(rows, key=lambda r: r.sequence_id)
    assert [r.sequence_id for r in by_id] == list(range(len(rows)))
    assert [r.length for r in by_id] == sorted((r.length for r in rows), reverse=True)


def test_repeated_rows_and_an_empty_table(spark):
    docs = documents(spark, ["one two three"] * 3)
    rows = packing.bucketed(packing.token_pieces(docs.selectExpr("null AS doc_id", "text"), ["doc_id"]), ["doc_id", "start"]).collect()
    assert len(rows) == len({r.sequence_id for r in rows}) and len(rows) % 3 == 0
    assert packing.bucketed(packing.token_pieces(docs.limit(0), ["doc_id"]), ["doc_id", "start"]).count() == 0
