from __future__ import annotations


import pyarrow as pa
import pyarrow.parquet
import pytest
import sentencepiece

from cardwatch.llm import pieces
from tests.llm.helpers import ODD_TEXTS, documents, prose


@pytest.fixture(scope="module")
def model():
    return pieces.PieceModel.load(pieces.default_model())


def both(model, texts):
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    ids = pa.chunked_array(list(pieces.encode(model, pa.array(texts, pa.string())))).combine_chunks()
    return ids, [library.encode(t or "") for t in texts]


def test_ids_equal_the_library_and_decode_to_the_text(model, sf0001):
    texts = [
        *ODD_TEXTS, " a", "a ", "  two   spaces ", "aaaaaaaaaaaaaaaaaaaaa", "line\n\nline\n", "naïve 😀 Ωmega", "x\x00y", "internationalisation's",
        *(prose(i, 200) for i in range(20)),
        *pa.parquet.read_table(f"{sf0001}/documents.parquet")["text"].to_pylist(),
    ]
    ids, expected = both(model, texts)
    assert ids.to_pylist() == expected
    assert pieces.decode(model, ids).to_pylist() == [t or "" for t in texts]


def test_a_literal_space_mark_survives(model):
    texts = ["a▁b", "▁"]
    assert pieces.decode(model, both(model, texts)[0]).to_pylist() == texts


def test_documents(spark):
    rows = pieces.encode_documents(documents(spark, ODD_TEXTS), ["doc_id"]).collect()
    assert len(rows) == len(ODD_TEXTS) and all(r.restored and r.n_pieces == len(r.piece_ids) for r in rows)
    assert pieces.encode_documents(documents(spark, []), ["doc_id"]).count() == 0
