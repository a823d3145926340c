from __future__ import annotations

import corpus_pipeline
from cardwatch.llm.tables import read_documents
from tests.llm.helpers import ODD_TEXTS, documents


def test_every_stage_over_the_documents(spark, sf0001):
    docs = read_documents(spark, sf0001)
    columns, rows = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001)
        assert docs.columns == columns, name
        assert 0 < docs.count() <= 3 * rows
    result = corpus_pipeline.run(spark, sf0001)
    assert result.where("NOT restored OR n_pieces != size(piece_ids)").isEmpty() and not result.isEmpty()


def test_odd_and_no_documents(spark, sf0001):
    odd = documents(spark, [*ODD_TEXTS, "token = 'abcdefghijklmnop'"])  # made-up credential
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, odd.limit(0), sf0001).count() == 0, name
        assert stage(spark, odd, sf0001).count() > 0, name
