"""Reports compared with their reference SQL on the shared tables and on the
copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from cardwatch.plans import reports as P
from tests.conftest import assert_matches_sql

CASES = [
    ("fraud_overview", P.fraud_overview, P.FRAUD_OVERVIEW_SQL, False),
    ("fraud_by_merchant_category", P.fraud_by_merchant_category, P.FRAUD_BY_MERCHANT_CATEGORY_SQL, True),
    ("fraud_by_location", P.fraud_by_location, P.FRAUD_BY_LOCATION_SQL, True),
    ("time_based_fraud_analysis", P.time_based_fraud_analysis, P.TIME_BASED_FRAUD_ANALYSIS_SQL, True),
    ("high_risk_customers", P.high_risk_customers, P.HIGH_RISK_CUSTOMERS_SQL, True),
    ("daily_fraud_trend", P.daily_fraud_trend, P.DAILY_FRAUD_TREND_SQL, True),
    (
        "high_value_suspicious_transactions",
        P.high_value_suspicious_transactions,
        P.HIGH_VALUE_SUSPICIOUS_TRANSACTIONS_SQL,
        True,
    ),
    ("rapid_transaction_detection", P.rapid_transaction_detection, P.RAPID_TRANSACTION_DETECTION_SQL, True),
    ("fraud_alert_status_summary", P.fraud_alert_status_summary, P.FRAUD_ALERT_STATUS_SUMMARY_SQL, True),
    ("weekend_vs_weekday_fraud", P.weekend_vs_weekday_fraud, P.WEEKEND_VS_WEEKDAY_FRAUD_SQL, False),
    ("device_type_fraud_analysis", P.device_type_fraud_analysis, P.DEVICE_TYPE_FRAUD_ANALYSIS_SQL, True),
    ("customer_risk_profile", P.customer_risk_profile, P.CUSTOMER_RISK_PROFILE_SQL, True),
    ("dataset_summary", P.dataset_summary, P.DATASET_SUMMARY_SQL, False),
    ("fraud_category_counts", P.fraud_category_counts, P.FRAUD_CATEGORY_COUNTS_SQL, True),
    ("high_value_fraud_share", P.high_value_fraud_share, P.HIGH_VALUE_FRAUD_SHARE_SQL, False),
    ("rapid_fraud_share", P.rapid_fraud_share, P.RAPID_FRAUD_SHARE_SQL, False),
    ("intl_night_risk_ratio", P.intl_night_risk_ratio, P.INTL_NIGHT_RISK_RATIO_SQL, False),
    ("fraud_by_hour_and_location", P.fraud_by_hour_and_location, P.FRAUD_BY_HOUR_AND_LOCATION_SQL, True),
    ("latest_alert_per_transaction", P.latest_alert_per_transaction, P.LATEST_ALERT_PER_TRANSACTION_SQL, False),
    ("alert_outcome_by_category", P.alert_outcome_by_category, P.ALERT_OUTCOME_BY_CATEGORY_SQL, False),
    ("reviewer_confirmation_rate", P.reviewer_confirmation_rate, P.REVIEWER_CONFIRMATION_RATE_SQL, False),
    ("alert_latency_summary", P.alert_latency_summary, P.ALERT_LATENCY_SUMMARY_SQL, False),
    ("alerts_without_payment", P.alerts_without_payment, P.ALERTS_WITHOUT_PAYMENT_SQL, False),
    ("payments_without_cardholder", P.payments_without_cardholder, P.PAYMENTS_WITHOUT_CARDHOLDER_SQL, False),
    ("customer_velocity_profile", P.customer_velocity_profile, P.CUSTOMER_VELOCITY_PROFILE_SQL, False),
    ("merchant_category_drift", P.merchant_category_drift, P.MERCHANT_CATEGORY_DRIFT_SQL, False),
    ("alert_backlog_age", P.alert_backlog_age, P.ALERT_BACKLOG_AGE_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, sf001, name, job, sql, ordered):
    assert_matches_sql(job(spark, sf001), sf001, sql, ordered=ordered)


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql_on_dirty_copy(spark, odd, name, job, sql, ordered):
    assert_matches_sql(job(spark, odd), odd, sql, ordered=ordered)
