"""The forest has no exact answer; check its shape and held-out quality."""

from __future__ import annotations

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from cardwatch.plans import inputs, modeling, preparation
from cardwatch.schemas import TRANSACTION_COLUMNS


@pytest.fixture(scope="module")
def scored(spark, sf001):
    return modeling.score_transactions(spark, sf001).cache()


def test_tree_summary(spark, sf001):
    trees = modeling.train_forest(spark, sf001).collect()
    assert len(trees) == 100
    assert sorted(t["tree_index"] for t in trees) == list(range(100))
    assert all(1 <= t["depth"] <= 10 for t in trees)
    assert all(t["node_count"] >= 1 for t in trees)


def test_every_leaf_holds_ten_rows(spark, sf001):
    forest = modeling.fitted_forest(spark, sf001)
    train = modeling.model_rows(spark, sf001).filter("split = 'train'")
    assembler, trees = forest.stages
    placed = trees.copy({trees.leafCol: "leaf"}).transform(assembler.transform(train))
    leaves = placed.select(F.posexplode(vector_to_array("leaf")).alias("tree", "leaf"))
    assert leaves.groupBy("tree", "leaf").count().agg(F.min("count")).first()[0] >= 10


def test_importances(spark, sf001):
    rows = modeling.feature_importance(spark, sf001).collect()
    assert len(rows) == 15
    assert sum(r["importance"] for r in rows) == pytest.approx(1.0, abs=1e-6)
    assert all(r["importance"] >= 0 for r in rows)
    assert [r["importance"] for r in rows] == sorted((r["importance"] for r in rows), reverse=True)
    assert "amount" in [r["feature"] for r in rows[:5]]


def test_train_and_evaluate_metrics(spark, sf001):
    m = {r["metric"]: r["value"] for r in modeling.train_and_evaluate_forest(spark, sf001).collect()}
    assert len(m) == 9
    test_rows = m["True Positives"] + m["False Positives"] + m["True Negatives"] + m["False Negatives"]
    assert m["Model Accuracy"] == pytest.approx(
        round(100 * (m["True Positives"] + m["True Negatives"]) / test_rows, 2), abs=0.011
    )
    assert m["ROC-AUC Score"] >= 0.65


def test_wide_export_holds_the_prepared_columns(spark, sf0001):
    out = modeling.export_test_predictions(spark, sf0001)
    assert len(out.columns) == 25
    assert out.select("transaction_id").exceptAll(
        modeling.stratified_split(spark, sf0001).filter("split = 'test'").select("transaction_id")
    ).isEmpty()
    exact = [c for c in TRANSACTION_COLUMNS if c not in ("avg_amount", "std_amount")]
    assert out.select(exact).exceptAll(inputs.transactions(spark, sf0001).select(exact)).isEmpty()
    flags = preparation.high_amount_flag(spark, sf0001)
    assert out.select("transaction_id", "is_high_amount").exceptAll(flags).isEmpty()
    modeling.prediction_table(spark, sf0001)
    modeling.score_transactions(spark, sf0001)
    assert out.count() == modeling.stratified_split(spark, sf0001).filter("split = 'test'").count()
