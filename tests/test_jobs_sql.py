"""Preparation, sampling and model-input jobs compared with their reference
SQL on the shared tables and on the copy with nulls and repeated rows."""

from __future__ import annotations

import pytest

from cardwatch.plans import modeling as Mo
from cardwatch.plans import preparation as Pr
from cardwatch.plans import sampling as Sa
from tests.conftest import assert_matches_sql

CASES = [
    ("prepare_transactions", Pr.prepare_transactions, Pr.PREPARE_TRANSACTIONS_SQL),
    ("validate_payments", Pr.validate_payments, Pr.VALIDATE_PAYMENTS_SQL),
    ("dedupe_payments", Pr.dedupe_payments, Pr.DEDUPE_PAYMENTS_SQL),
    ("normalize_payment_text", Pr.normalize_payment_text, Pr.NORMALIZE_PAYMENT_TEXT_SQL),
    ("category_value_counts", Pr.category_value_counts, Pr.CATEGORY_VALUE_COUNTS_SQL),
    ("calendar_features", Pr.calendar_features, Pr.CALENDAR_FEATURES_SQL),
    ("customer_baseline", Pr.customer_baseline, Pr.CUSTOMER_BASELINE_SQL),
    ("risk_scoring", Pr.risk_scoring, Pr.RISK_SCORING_SQL),
    ("customer_dimension", Pr.customer_dimension, Pr.CUSTOMER_DIMENSION_SQL),
    ("build_alerts", Pr.build_alerts, Pr.BUILD_ALERTS_SQL),
    ("build_risk_tables", Pr.build_risk_tables, Pr.BUILD_RISK_TABLES_SQL),
    ("assign_weighted_category", Pr.assign_weighted_category, Pr.ASSIGN_WEIGHTED_CATEGORY_SQL),
    ("export_transactions_csv", Pr.export_transactions_csv, Pr.EXPORT_TRANSACTIONS_CSV_SQL),
    ("write_partitioned_transactions", Pr.write_partitioned_transactions, Pr.WRITE_PARTITIONED_TRANSACTIONS_SQL),
    ("amount_quantile", Pr.amount_quantile, Pr.AMOUNT_QUANTILE_SQL),
    ("high_amount_flag", Pr.high_amount_flag, Pr.HIGH_AMOUNT_FLAG_SQL),
    ("previous_transaction_gap", Pr.previous_transaction_gap, Pr.PREVIOUS_TRANSACTION_GAP_SQL),
    ("rapid_burst_sessions", Pr.rapid_burst_sessions, Pr.RAPID_BURST_SESSIONS_SQL),
    ("pick_high_amount", Sa.pick_high_amount, Sa.PICK_HIGH_AMOUNT_SQL),
    ("pick_rapid", Sa.pick_rapid, Sa.PICK_RAPID_SQL),
    ("pick_odd_hour_international", Sa.pick_odd_hour_international, Sa.PICK_ODD_HOUR_INTERNATIONAL_SQL),
    ("pick_remainder", Sa.pick_remainder, Sa.PICK_REMAINDER_SQL),
    ("label_by_quota", Sa.label_by_quota, Sa.LABEL_BY_QUOTA_SQL),
    ("exact_sample", Sa.exact_sample, Sa.EXACT_SAMPLE_SQL),
    ("largest_amounts", Sa.largest_amounts, Sa.LARGEST_AMOUNTS_SQL),
    ("encode_categories", Mo.encode_categories, Mo.ENCODE_CATEGORIES_SQL),
    ("time_flags", Mo.time_flags, Mo.TIME_FLAGS_SQL),
    ("amount_zscore", Mo.amount_zscore, Mo.AMOUNT_ZSCORE_SQL),
    ("feature_matrix", Mo.feature_matrix, Mo.FEATURE_MATRIX_SQL),
    ("stratified_split", Mo.stratified_split, Mo.STRATIFIED_SPLIT_SQL),
    ("split_summary", Mo.split_summary, Mo.SPLIT_SUMMARY_SQL),
    ("standardize_features", Mo.standardize_features, Mo.STANDARDIZE_FEATURES_SQL),
    ("balanced_weights", Mo.balanced_weights, Mo.BALANCED_WEIGHTS_SQL),
    ("prediction_table", Mo.prediction_table, Mo.PREDICTION_TABLE_SQL),
    ("confusion_matrix", Mo.confusion_matrix, Mo.CONFUSION_MATRIX_SQL),
    ("classification_report", Mo.classification_report, Mo.CLASSIFICATION_REPORT_SQL),
    ("roc_auc", Mo.roc_auc, Mo.ROC_AUC_SQL),
    ("model_metrics", Mo.model_metrics, Mo.MODEL_METRICS_SQL),
    ("rule_threshold_sweep", Mo.rule_threshold_sweep, Mo.RULE_THRESHOLD_SWEEP_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf001, name, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql_on_dirty_copy(spark, odd, name, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql)
