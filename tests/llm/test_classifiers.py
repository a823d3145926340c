from __future__ import annotations

import os

import pytest

from cardwatch.llm import language, toxicity
from tests.llm.helpers import ODD_TEXTS, documents, prose

WORDS = {"en": "the of and with this that was", "el": "και το την είναι στο για", "ru": "это как его она для что"}


def test_languages_and_their_spans(spark):
    texts = [" ".join((w.split() * 9)[i % 5 :]) for w in WORDS.values() for i in range(8)]
    model = language.learn_languages(documents(spark, texts, lang=[k for k in WORDS for _ in range(8)]))
    mixed = " ".join([WORDS["en"]] * 6 + [WORDS["ru"]] * 2)
    rows = language.identify_languages(documents(spark, [WORDS["el"], mixed, *ODD_TEXTS]), ["doc_id"], model).collect()
    found = {r.doc_id: r for r in rows}
    assert found[0].lang_pred == "el" and found[1].lang_pred == "en"
    assert [(s.first_word, s.end_word, s.lang) for s in found[1].spans] == [(0, 42, "en"), (42, 54, "ru")]
    for i, text in enumerate(ODD_TEXTS):
        assert (found[i + 2].lang_pred == "und") == (not any(c.isalpha() for c in text or ""))
        assert 0 <= found[i + 2].score <= 1


def test_nothing_to_learn_from(spark):
    docs = documents(spark, ["a", None])
    model = language.learn_languages(docs.where("doc_id < 0"))
    assert {r.lang_pred for r in language.identify_languages(docs, ["doc_id"], model).collect()} == {"und"}
    assert toxicity.learn_toxicity(docs.selectExpr("text", "0 AS toxic")) is None
    assert {r.score for r in toxicity.score_toxicity(docs, ["doc_id"], None).collect()} == {0.0}


def test_insults_are_found_through_gaps_and_endings(spark):
    # Insults and texts are made up for the test.
    insults = ["grobnak", "velfuzz", "quimpex"]
    rows = [(prose(i, 40) + (f" {insults[i % 3]} " if i % 4 == 0 else " ") + prose(i + 999, 40), int(i % 4 == 0)) for i in range(400)]
    model = toxicity.learn_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    new = [prose(5000, 80) + f" {w}" for w in ("grobnak", "g.r.obnak", "velfuzzing", "quimp-ex!", "Grobnaks,", "g--r--o--b--n--a--k", "v e l f u z z", "q. u. i. m. p. e. x.")]
    clean = [prose(6000 + i, 80) + " a b c 1 2 3 4" * (i % 2) for i in range(20)]
    scored = toxicity.score_toxicity(documents(spark, [*new, *clean, *ODD_TEXTS]), ["doc_id"], model).collect()
    score = {r.doc_id: r.score for r in scored}
    assert all(score[i] >= 0.5 for i in range(len(new)))
    assert all(score[i] < 0.5 for i in range(len(new), len(score)))


@pytest.mark.parametrize("job, column, least", [("languages", "lang", 0.97), ("toxicity", "toxic", 0.93)])
def test_held_out_accuracy(spark, job, column, least):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    if job == "languages":
        truth, found = spark.read.parquet(f"{data}/documents.parquet"), language.document_languages(spark, data)
        right = "lang_pred = truth"
    else:
        truth, found = spark.read.parquet(f"{data}/labels.parquet"), toxicity.document_toxicity(spark, data)
        right = "predicted = truth"
    both = found.where("held_out").join(truth.selectExpr("doc_id", f"{column} AS truth"), "doc_id").where("truth IS NOT NULL")
    assert both.selectExpr(f"avg(CAST({right} AS INT))").first()[0] >= least
