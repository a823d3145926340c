"""Plan checks: the jobs stay in the JVM (no Python UDF nodes), read only the
columns they need with the null filters pushed to the scan, and never window
over transaction rows without a partition key."""

from __future__ import annotations

import re

import pytest

from cardwatch.plans import inputs, preparation, reports

JOBS = {
    "fraud_overview": reports.fraud_overview,
    "fraud_by_merchant_category": reports.fraud_by_merchant_category,
    "high_risk_customers": reports.high_risk_customers,
    "rapid_transaction_detection": reports.rapid_transaction_detection,
    "customer_risk_profile": reports.customer_risk_profile,
    "fraud_alert_status_summary": reports.fraud_alert_status_summary,
    "customer_baseline": preparation.customer_baseline,
    "previous_transaction_gap": preparation.previous_transaction_gap,
    "rapid_burst_sessions": preparation.rapid_burst_sessions,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_and_partitioned_windows(spark, sf0001, name):
    plan = _plan(JOBS[name](spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    windows = 0
    for line in plan.splitlines():
        m = re.search(r"Window \[.*\], \[(.*?)\], \[", line)
        if m:
            windows += 1
            assert m.group(1).strip(), f"unpartitioned window: {line.strip()}"
    if name in ("rapid_transaction_detection", "previous_transaction_gap", "rapid_burst_sessions"):
        assert windows >= 2


def test_scan_prunes_columns_and_pushes_filters(spark, sf0001):
    plan = _plan(reports.fraud_by_location(spark, sf0001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "payments" in line]
    assert scans
    for scan in scans:
        assert "IsNotNull(customer_id)" in scan and "IsNotNull(transaction_date)" in scan
    alerts_plan = _plan(reports.fraud_alert_status_summary(spark, sf0001))
    scan = next(line for line in alerts_plan.splitlines() if "FileScan parquet" in line)
    assert "alert_date" not in scan.split("ReadSchema:")[1]


def test_top_fifty_is_a_partial_top_k(spark, sf0001):
    plan = _plan(reports.high_value_suspicious_transactions(spark, sf0001))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


@pytest.mark.parametrize(
    ("job", "unread"),
    [
        (reports.fraud_overview, ["merchant_category", "location", "device_type"]),
        (reports.customer_velocity_profile, ["amount", "merchant_category", "location", "device_type", "is_fraud"]),
        (preparation.assign_weighted_category, ["customer_id", "transaction_date", "amount", "device_type", "is_fraud"]),
    ],
)
def test_repeats_are_removed_on_the_needed_columns_only(spark, sf0001, job, unread):
    scans = [line for line in _plan(job(spark, sf0001)).splitlines() if "FileScan parquet" in line]
    assert scans
    assert not [c for scan in scans for c in unread if f"{c}#" in scan]


def test_baselines_come_from_one_pass_over_the_payments(spark, sf0001):
    plan = _plan(inputs.transactions(spark, sf0001))
    assert plan.count("REPARTITION_BY_COL") == 1
