"""Jobs on alerts, their reviews, the risk rules and the history behind each
payment, each with the SQL that states its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.operators import history
from cardwatch.operators import monitoring as M
from cardwatch.operators.enrich import customer_baseline
from cardwatch.plans import inputs
from cardwatch.plans.sql_parts import CLEAN_CTE, SCORED_CTE, pct
from cardwatch.sources.tables import read_alert_reviews


def alert_coverage_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud that alerts caught and missed per week, and their false alarms."""
    return M.alert_coverage_by_week(
        inputs.cleaned(spark, data_dir, "transaction_date", "amount", "is_fraud"), inputs.fraud_alerts(spark, data_dir)
    )


ALERT_COVERAGE_BY_WEEK_SQL = f"""WITH {CLEAN_CTE},
a AS (SELECT t.*, transaction_id IN (SELECT transaction_id FROM fraud_alerts) AS alerted FROM t),
w AS (
  SELECT CAST(date_trunc('week', transaction_date) AS DATE) AS week_start,
    count(*) FILTER (WHERE is_fraud = 1) AS fraud_payments,
    count(*) FILTER (WHERE is_fraud = 1 AND alerted) AS alerted_fraud,
    count(*) FILTER (WHERE is_fraud = 1 AND NOT alerted) AS missed_fraud,
    coalesce(sum(amount) FILTER (WHERE is_fraud = 1 AND NOT alerted), 0.0) AS missed_fraud_amount,
    count(*) FILTER (WHERE is_fraud = 0 AND alerted) AS alerted_legitimate
  FROM a GROUP BY ALL
)
SELECT *, {pct('alerted_fraud', 'fraud_payments')} AS fraud_recall_pct,
  {pct('alerted_fraud', 'alerted_fraud + alerted_legitimate')} AS alert_precision_pct
FROM w ORDER BY week_start"""


def alert_time_to_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours from alert to final decision per outcome, and changed decisions."""
    return M.alert_time_to_close(inputs.fraud_alerts(spark, data_dir), read_alert_reviews(spark, data_dir))


ALERT_TIME_TO_CLOSE_SQL = """WITH r AS (
  SELECT alert_id, count(DISTINCT decision) > 1 AS changed,
    last(decision ORDER BY review_date, review_id) AS decision, max(review_date) AS review_date
  FROM alert_reviews GROUP BY alert_id
),
c AS (
  SELECT changed, CASE WHEN decision IN ('Confirmed', 'False Positive') THEN decision ELSE 'Open' END AS outcome,
    CASE WHEN decision IN ('Confirmed', 'False Positive')
      THEN date_diff('microsecond', alert_date, review_date) / 3600000000.0 END AS hours
  FROM fraud_alerts LEFT JOIN r USING (alert_id)
)
SELECT outcome, count(*) AS alerts, count(*) FILTER (WHERE changed) AS changed_alerts,
  avg(hours) AS avg_hours_to_close, median(hours) AS median_hours_to_close, max(hours) AS max_hours_to_close
FROM c GROUP BY outcome"""


def reviewer_weekly_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decisions per reviewer and week: confirmed, and later overturned."""
    return M.reviewer_weekly_workload(read_alert_reviews(spark, data_dir))


REVIEWER_WEEKLY_WORKLOAD_SQL = """WITH r AS (
  SELECT *, lead(decision) OVER (PARTITION BY alert_id ORDER BY review_date, review_id) AS next_decision
  FROM alert_reviews
)
SELECT CAST(date_trunc('week', review_date) AS DATE) AS week_start, reviewed_by,
  count(*) AS decisions, count(DISTINCT alert_id) AS alerts,
  count(*) FILTER (WHERE decision = 'Confirmed') AS confirmed,
  count(*) FILTER (WHERE next_decision <> decision) AS overturned
FROM r WHERE decision IN ('Confirmed', 'False Positive')
GROUP BY ALL ORDER BY week_start, reviewed_by NULLS FIRST"""


def risk_rule_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each risk rule fires, and how much fraud it alone catches."""
    t = inputs.cleaned(spark, data_dir, "customer_id", "transaction_date", "amount", "location", "is_fraud")
    return M.risk_rule_effectiveness(customer_baseline(t))


RISK_RULE_EFFECTIVENESS_SQL = f"""WITH {SCORED_CTE},
f AS (
  SELECT is_fraud, [
    coalesce(amount > avg_amount + 2 * std_amount, false), coalesce(location = 'International', false),
    hour < 6, coalesce(amount > 500, false), is_weekend = 1] AS fires
  FROM tx
),
r(i, rule, points) AS (
  VALUES (1, 'amount_outlier', 30), (2, 'international', 20), (3, 'night', 15), (4, 'large_amount', 25), (5, 'weekend', 10)
),
c AS (
  SELECT rule, points, count(*) FILTER (WHERE fires[i]) AS fired,
    CAST(coalesce(sum(is_fraud) FILTER (WHERE fires[i]), 0) AS BIGINT) AS fraud_count,
    count(*) FILTER (WHERE fires[i] AND len(list_filter(fires, lambda x: x)) = 1) AS fired_alone,
    CAST(coalesce(sum(is_fraud) FILTER (WHERE fires[i] AND len(list_filter(fires, lambda x: x)) = 1), 0) AS BIGINT)
      AS fraud_alone
  FROM r, f GROUP BY rule, points
)
SELECT rule, points, fired, fraud_count, {pct('fraud_count', 'fired')} AS fraud_rate_pct,
  {pct('fraud_count', '(SELECT sum(is_fraud) FROM tx)')} AS share_of_fraud_pct, fired_alone, fraud_alone
FROM c"""


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline and last 24 hours of the card holder just before each payment."""
    return history.point_in_time_features(inputs.cleaned(spark, data_dir, "customer_id", "transaction_date", "amount"))


POINT_IN_TIME_FEATURES_SQL = f"""WITH {CLEAN_CTE}
SELECT transaction_id, customer_id, count(*) OVER earlier AS prior_payments,
  avg(amount) OVER earlier AS prior_avg_amount, stddev_samp(amount) OVER earlier AS prior_std_amount,
  count(*) OVER day AS payments_24h, coalesce(sum(amount) OVER day, 0.0) AS amount_24h
FROM t
WINDOW earlier AS (PARTITION BY customer_id ORDER BY transaction_date
    RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
  day AS (PARTITION BY customer_id ORDER BY transaction_date
    RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)"""
