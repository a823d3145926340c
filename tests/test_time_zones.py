from __future__ import annotations

import pytest

from cardwatch.functions.columns import minutes_between
from cardwatch.plans import preparation, reports, runner
from tests.conftest import assert_matches_sql


@pytest.fixture(params=["America/New_York", "Europe/Berlin"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_gap_over_a_clock_change(spark, zone):
    for day in ("2025-03-09", "2025-03-30"):
        row = spark.sql(f"SELECT TIMESTAMP_NTZ '{day} 01:50:00' AS a, TIMESTAMP_NTZ '{day} 03:09:03' AS b")
        assert row.select(minutes_between("a", "b")).first()[0] == pytest.approx(79.05)


@pytest.mark.parametrize(
    "job, sql",
    [
        (preparation.previous_transaction_gap, preparation.PREVIOUS_TRANSACTION_GAP_SQL),
        (preparation.rapid_burst_sessions, preparation.RAPID_BURST_SESSIONS_SQL),
        (reports.alert_latency_summary, reports.ALERT_LATENCY_SUMMARY_SQL),
        (reports.customer_velocity_profile, reports.CUSTOMER_VELOCITY_PROFILE_SQL),
        (reports.merchant_category_drift, reports.MERCHANT_CATEGORY_DRIFT_SQL),
    ],
)
def test_results_do_not_depend_on_the_session_zone(spark, sf001, zone, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)


def test_a_missing_table_fails_only_its_reports(spark, sf0001, tmp_path):
    for name in ("payments", "fraud_alerts"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{sf0001}/{name}.parquet")
    status = {r.report_name: r.status for r in runner.run_fraud_reports(spark, str(tmp_path)).collect()}
    failed = {"high_risk_customers", "high_value_suspicious_transactions", "customer_risk_profile"}
    assert {k for k, v in status.items() if v == "failed"} == failed and len(status) == 12
