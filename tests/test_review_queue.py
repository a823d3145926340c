"""The ranked review queue: who is in it, in which order, and how good the model is."""

from __future__ import annotations

import pytest
from cardwatch.plans import inputs
from cardwatch.plans import review_queue as Q
from cardwatch.sources.tables import read_alert_reviews
from tests.conftest import duck_rows

OPEN_ALERTS = """SELECT alert_id, transaction_id, customer_id, amount FROM fraud_alerts a
WHERE coalesce((SELECT last(decision ORDER BY review_date, review_id) FROM alert_reviews r WHERE r.alert_id = a.alert_id), '')
  NOT IN ('Confirmed', 'False Positive')"""


def test_queue_holds_the_open_alerts_in_order(spark, odd):
    rows = Q.rank_review_queue(spark, odd).orderBy("queue_rank").collect()
    assert sorted(tuple(r[1:5]) for r in rows) == sorted(duck_rows(odd, OPEN_ALERTS)[1])
    assert [r.queue_rank for r in rows] == list(range(1, len(rows) + 1))
    assert all(0 <= r.confirm_probability <= 1 for r in rows)
    assert all(r.expected_loss == (None if r.amount is None else r.confirm_probability * r.amount) for r in rows)
    order = [(r.expected_loss is None, -(r.expected_loss or 0), r.alert_id) for r in rows]
    assert order == sorted(order)


def test_without_both_outcomes_there_is_no_probability(spark, sf0001):
    alerts, payments = inputs.fraud_alerts(spark, sf0001), inputs.payments(spark, sf0001)
    reviews = read_alert_reviews(spark, sf0001)
    for some in (reviews.limit(0), reviews.where("decision = 'Confirmed'")):
        rows = Q.rank_queue(alerts, some, payments).orderBy("queue_rank").collect()
        assert rows and all(r.confirm_probability is None and r.expected_loss is None for r in rows)
        assert [r.alert_id for r in rows] == sorted(r.alert_id for r in rows)
    assert Q.rank_queue(alerts.limit(0), reviews, payments).count() == 0
