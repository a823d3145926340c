"""Weekly versions of the transactions table: what each holds, and what an
interrupted or repeated load leaves behind."""

from __future__ import annotations

import datetime as dt

import pytest

from cardwatch.operators.enrich import prepare
from cardwatch.plans import inputs
from cardwatch.plans import weekly_versions as W
from tests.conftest import assert_matches_sql, assert_rows_match

FIRST = dt.date(2025, 3, 3)
SECOND, THIRD = FIRST + dt.timedelta(days=7), FIRST + dt.timedelta(days=14)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_report_matches_sql(spark, request, scale):
    data = request.getfixturevalue(scale)
    assert_matches_sql(W.transactions_versions(spark, data), data, W.TRANSACTIONS_VERSIONS_SQL)


def same_table(found, expected):
    assert_rows_match(found.columns, [tuple(r) for r in found.collect()], expected.columns, [tuple(r) for r in expected.collect()])


def test_versions_equal_a_full_preparation_of_their_time(spark, sf0001, tmp_path):
    payments, path = inputs.payments(spark, sf0001), str(tmp_path)
    assert [W.load_week(payments, w, path) for w in (FIRST, SECOND, THIRD)] == [1, 2, 3]
    same_table(W.read_version(spark, path, 2), prepare(payments.where("transaction_date < '2025-03-17'")))
    same_table(W.read_version(spark, path), prepare(payments.where("transaction_date < '2025-03-24'")))


def test_repeated_and_interrupted_loads(spark, sf0001, tmp_path, monkeypatch):
    payments, path = inputs.payments(spark, sf0001), str(tmp_path)
    W.load_week(payments, FIRST, path)
    before = sorted(W.read_version(spark, path).collect())

    with monkeypatch.context() as m:
        # The load stops after the week's payments are written.
        def stop(*_):
            raise RuntimeError("stopped")

        m.setattr(W, "_payments", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            W.load_week(payments, SECOND, path)
    assert sorted(W.read_version(spark, path).collect()) == before
    assert W.compare_versions(spark, path).count() == 1

    assert [W.load_week(payments, w, path) for w in (SECOND, SECOND, FIRST)] == [2, 2, 1]
    same_table(W.read_version(spark, path), prepare(payments.where("transaction_date < '2025-03-17'")))
    W.load_week(payments, THIRD + dt.timedelta(days=7), path)
    with pytest.raises(ValueError, match="older"):
        W.load_week(payments, THIRD, path)


def test_nothing_loaded(spark, tmp_path):
    assert W.compare_versions(spark, str(tmp_path)).count() == 0
    with pytest.raises(ValueError, match="no version"):
        W.read_version(spark, str(tmp_path))
