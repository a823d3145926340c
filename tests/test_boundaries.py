"""Hand-made boundary rows: strict bounds, ties, NULL deviations, unmatched
joins, and the High Risk tier that the shared tables never reach.
2024-01-01 is a Monday."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardwatch import schemas
from cardwatch.operators import cleaning, enrich, features, reports
from cardwatch.operators.labels import label_by_quota
from cardwatch.plans import inputs

# Payments made up for the test: id, customer, time, amount, location, is_fraud.
ROWS = [
    (1, 1, "2024-01-01 09:00:00", 10.0, "Domestic", 0),
    (2, 1, "2024-01-01 09:09:59", 10.0, "Domestic", 1),
    (3, 1, "2024-01-01 09:19:59", 10.0, "Domestic", 0),
    (4, 1, "2024-01-01 09:49:59", 10.0, "Domestic", 0),
    (5, 1, "2024-01-01 09:49:59", 10.0, "Domestic", 0),
    (6, 1, "2024-01-06 03:00:00", 610.0, "International", 1),
    (7, 2, "2024-01-07 05:59:59", 500.01, "International", 1),
    (8, 3, "2024-01-02 00:00:00", 600.0, "International", 0),
    (9, 4, "2024-01-06 23:30:00", 500.0, "International", 0),
    (10, 5, "2024-01-03 06:00:00", 20.0, "Domestic", 0),
    (11, 5, "2024-01-03 17:59:59", 20.0, "Domestic", 0),
    (12, 5, "2024-01-03 18:00:00", 20.0, "Domestic", 0),
    (13, 5, "2024-01-03 22:00:00", 20.0, "Domestic", 0),
    (14, 6, "2024-01-04 02:00:00", 700.0, "International", 1),
]


@pytest.fixture(scope="module")
def payments(spark):
    data = [
        (i, c, dt.datetime.fromisoformat(ts), a, "Retail", loc, "POS", f)
        for i, c, ts, a, loc, f in ROWS
    ]
    return spark.createDataFrame(data, schemas.PAYMENTS)


@pytest.fixture(scope="module")
def cardholders(spark):
    return spark.createDataFrame(
        [(i, f"Customer_{i}", None, None) for i in (1, 2, 3, 4, 5, 7)], schemas.CARDHOLDERS
    )


@pytest.fixture(scope="module")
def scored(payments):
    return enrich.prepare(payments)


def test_scores(scored):
    got = dict(scored.select("transaction_id", "risk_score").collect())
    assert got == {1: 0, 2: 0, 3: 0, 4: 0, 5: 0, 6: 100, 7: 70, 8: 60, 9: 30, 10: 0, 11: 0, 12: 0, 13: 0, 14: 60}


def test_baselines(scored):
    rows = {r["transaction_id"]: r for r in scored.collect()}
    assert rows[1]["avg_amount"] == pytest.approx(110.0)
    assert rows[1]["std_amount"] == pytest.approx(244.948974, rel=1e-6)
    assert rows[1]["transaction_count"] == 6
    assert rows[10]["std_amount"] == 0.0
    assert rows[7]["std_amount"] is None and rows[7]["transaction_count"] == 1


def test_overview(scored, spark):
    r = reports.fraud_overview(scored).first()
    assert tuple(r) == (14, 4, 28.57, 1820.01, 217.14, 455.0)
    only5 = reports.fraud_overview(scored.filter("customer_id = 5")).first()
    assert tuple(only5) == (4, 0, 0.0, 0.0, 20.0, None)
    empty = reports.fraud_overview(scored.filter("customer_id = -1")).first()
    assert tuple(empty) == (0, None, None, None, None, None)


def test_high_risk_customers(scored, cardholders):
    rows = [tuple(r) for r in reports.high_risk_customers(scored, cardholders).collect()]
    assert rows == [(1, "Customer_1", 6, 2, 660.0, 620.0, 16.67)]


def test_high_value_suspicious(scored, cardholders):
    ids = [r["transaction_id"] for r in reports.high_value_suspicious_transactions(scored, cardholders).collect()]
    assert ids == [6, 7, 8]


def test_customer_risk_profile_tiers(scored, cardholders):
    rows = reports.customer_risk_profile(scored, cardholders).collect()
    assert [(r["customer_id"], r["risk_category"]) for r in rows] == [
        (2, "High Risk"),
        (3, "Medium Risk"),
        (4, "Low Risk"),
        (1, "Low Risk"),
        (5, "Low Risk"),
    ]


def test_time_flags_and_zscore(scored):
    out = features.amount_zscore(features.time_flags(scored))
    rows = {r["transaction_id"]: r for r in out.collect()}
    assert sorted(i for i, r in rows.items() if r["is_night"] == 1) == [6, 7, 8, 9, 13, 14]
    assert sorted(i for i, r in rows.items() if r["is_business_hours"] == 1) == [1, 2, 3, 4, 5, 11]
    assert rows[1]["amount_zscore"] == pytest.approx(-0.4082, abs=1e-4)
    assert rows[6]["amount_zscore"] == pytest.approx(2.0412, abs=1e-4)
    assert rows[10]["amount_zscore"] == 0.0
    assert rows[7]["amount_zscore"] is None


def test_high_amount_cutoff(scored):
    q = features.high_amount_cutoff(scored)
    assert q == pytest.approx(641.5)
    flagged = features.high_amount_flag(scored, q).filter("is_high_amount = 1").collect()
    assert [r["transaction_id"] for r in flagged] == [14]


def test_no_labels_below_25_rows(payments):
    labelled = label_by_quota(enrich.calendar_features(cleaning.clean_payments(payments)))
    assert labelled.agg(F.sum("label")).first()[0] == 0


def test_scaling_and_weights(spark):
    train = spark.createDataFrame([(1.0, 7.0), (3.0, 7.0)], "a double, b double")
    stats = features.scaling_stats(train, ["a", "b"])
    assert stats == {"a": (2.0, 1.0), "b": (7.0, 1.0)}
    test = spark.createDataFrame([(5.0, 7.0)], "a double, b double")
    assert tuple(features.standardize(test, stats).first()) == (3.0, 0.0)
    labels = spark.createDataFrame([(0,)] * 6720 + [(1,)] * 280, "is_fraud int")
    w = features.class_weights(labels)
    assert w[0] == pytest.approx(0.520833, abs=1e-6) and w[1] == pytest.approx(12.5)


def test_test_quota():
    assert features.test_quota({0: 9600, 1: 400}) == {0: 2880, 1: 120}
    assert sum(features.test_quota({0: 7, 1: 3}).values()) == 3
    assert features.test_quota({0: 5, 1: 5}) == {0: 1, 1: 2}


def test_hot_customer_path_matches(payments):
    # Every customer with more than one row goes through the broadcast path.
    t = enrich.calendar_features(cleaning.clean_payments(payments))
    plain = enrich.customer_baseline(t).select("transaction_id", "avg_amount", "std_amount", "transaction_count")
    hot = enrich.customer_baseline(t, hot_key_rows=1, max_hot_keys=1_000_000).select(
        "transaction_id", "avg_amount", "std_amount", "transaction_count"
    )
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, hot.collect()))
    assert plain.count() == t.count()


def test_label_quota_parameters(spark, sf0001):
    t = inputs.cleaned(spark, sf0001)
    n = t.count()
    labelled = label_by_quota(t, per_hundred=10, share_tenths={"high": 5, "rapid": 2, "intl": 1})
    counts = {r["pick"]: r["n"] for r in labelled.groupBy("pick").agg(F.count(F.lit(1)).alias("n")).collect()}
    target = (10 * n) // 100
    assert sum(v for k, v in counts.items() if k is not None) == target
    assert counts["high"] == (5 * target) // 10
