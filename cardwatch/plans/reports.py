"""The fraud reports as runnable jobs over a data folder, each with the SQL
that states its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.operators import reports as R
from cardwatch.operators.selection import exact_percentiles
from cardwatch.operators.sequence import with_previous
from cardwatch.plans import inputs
from cardwatch.plans.sql_parts import CLEAN_CTE, GAP_CTE, SCORED_CTE, pct, r2

_CORE = f"""count(*) AS total_transactions,
    CAST(sum(is_fraud) AS BIGINT) AS fraud_count,
    {r2(pct('sum(is_fraud)', 'count(*)'))} AS fraud_rate_pct"""
_FRAUD_AMOUNT = "sum(CASE WHEN is_fraud = 1 THEN amount ELSE 0.0 END)"


def fraud_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row dashboard: volume, fraud count, fraud rate and fraud amounts."""
    return R.fraud_overview(inputs.cleaned(spark, data_dir, "amount", "is_fraud"))


FRAUD_OVERVIEW_SQL = f"""WITH {CLEAN_CTE}
SELECT {_CORE},
  {r2(_FRAUD_AMOUNT)} AS fraud_amount,
  {r2('avg(amount)')} AS avg_transaction_amount,
  {r2('avg(CASE WHEN is_fraud = 1 THEN amount END)')} AS avg_fraud_amount
FROM t"""


def fraud_by_merchant_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud volume, rate and amount per merchant category, riskiest first."""
    return R.fraud_by_merchant_category(inputs.cleaned(spark, data_dir, "merchant_category", "amount", "is_fraud"))


FRAUD_BY_MERCHANT_CATEGORY_SQL = f"""WITH {CLEAN_CTE}
SELECT merchant_category, {_CORE}, {r2(_FRAUD_AMOUNT)} AS total_fraud_amount
FROM t GROUP BY merchant_category
ORDER BY fraud_rate_pct DESC, merchant_category NULLS FIRST"""


def fraud_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud volume, rate and mean amount, domestic versus international."""
    return R.fraud_by_location(inputs.cleaned(spark, data_dir, "location", "amount", "is_fraud"))


FRAUD_BY_LOCATION_SQL = f"""WITH {CLEAN_CTE}
SELECT location, {_CORE}, {r2('avg(amount)')} AS avg_amount
FROM t GROUP BY location
ORDER BY fraud_rate_pct DESC, location NULLS FIRST"""


def time_based_fraud_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud volume and rate by hour of the day."""
    return R.time_based_fraud_analysis(inputs.cleaned(spark, data_dir, "transaction_date", "is_fraud"))


TIME_BASED_FRAUD_ANALYSIS_SQL = f"""WITH {CLEAN_CTE}
SELECT hour, {_CORE} FROM t GROUP BY hour ORDER BY hour"""


def high_risk_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card holders with two or more fraud payments, worst first."""
    return R.high_risk_customers(inputs.transactions(spark, data_dir), inputs.cardholders(spark, data_dir))


HIGH_RISK_CUSTOMERS_SQL = f"""WITH {SCORED_CTE},
per AS (
  SELECT customer_id, {_CORE},
    sum(amount) AS total_spent, {_FRAUD_AMOUNT} AS fraud_amount, avg(risk_score) AS avg_risk_score
  FROM tx GROUP BY customer_id
)
SELECT per.customer_id, c.customer_name, total_transactions, fraud_count,
  {r2('total_spent')} AS total_spent, {r2('fraud_amount')} AS fraud_amount,
  {r2('avg_risk_score')} AS avg_risk_score
FROM per JOIN cardholders c ON per.customer_id = c.customer_id
WHERE fraud_count >= 2
ORDER BY fraud_count DESC, fraud_amount DESC, per.customer_id"""


def daily_fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily volume, fraud count, fraud rate and total amount."""
    return R.daily_fraud_trend(inputs.cleaned(spark, data_dir, "transaction_date", "amount", "is_fraud"))


DAILY_FRAUD_TREND_SQL = f"""WITH {CLEAN_CTE}
SELECT CAST(transaction_date AS DATE) AS transaction_day, {_CORE}, {r2('sum(amount)')} AS total_amount
FROM t GROUP BY 1 ORDER BY 1"""


def high_value_suspicious_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty highest-risk large payments of known card holders."""
    return R.high_value_suspicious_transactions(
        inputs.transactions(spark, data_dir), inputs.cardholders(spark, data_dir)
    )


HIGH_VALUE_SUSPICIOUS_TRANSACTIONS_SQL = f"""WITH {SCORED_CTE}
SELECT tx.transaction_id, tx.customer_id, c.customer_name, tx.transaction_date, tx.amount,
  tx.merchant_category, tx.location, tx.risk_score, tx.is_fraud
FROM tx JOIN cardholders c ON tx.customer_id = c.customer_id
WHERE tx.amount > 300 AND tx.risk_score > 50
ORDER BY tx.risk_score DESC, tx.amount DESC, tx.transaction_id
LIMIT 50"""


def rapid_transaction_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments less than 30 minutes after the holder's previous payment."""
    return R.rapid_transaction_detection(
        with_previous(inputs.cleaned(spark, data_dir, "customer_id", "transaction_date", "amount", "is_fraud")), 30.0
    )


RAPID_TRANSACTION_DETECTION_SQL = f"""WITH {GAP_CTE}
SELECT customer_id, transaction_id, transaction_date, amount, is_fraud,
  {r2('gap_micros / 60000000.0')} AS minutes_since_last
FROM g WHERE gap_micros < 1800000000
ORDER BY customer_id, transaction_date, transaction_id"""


def fraud_alert_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert counts, amounts and affected card holders per status and reviewer."""
    return R.fraud_alert_status_summary(inputs.fraud_alerts(spark, data_dir))


FRAUD_ALERT_STATUS_SUMMARY_SQL = f"""SELECT status, count(*) AS alert_count, {r2('sum(amount)')} AS total_amount,
  reviewed_by, count(DISTINCT customer_id) AS affected_customers
FROM fraud_alerts GROUP BY status, reviewed_by
ORDER BY alert_count DESC, status NULLS FIRST, reviewed_by NULLS FIRST"""


def weekend_vs_weekday_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud volume, rate and mean amount, weekend against weekday."""
    return R.weekend_vs_weekday_fraud(inputs.cleaned(spark, data_dir, "transaction_date", "amount", "is_fraud"))


WEEKEND_VS_WEEKDAY_FRAUD_SQL = f"""WITH {CLEAN_CTE}
SELECT CASE WHEN is_weekend = 1 THEN 'Weekend' ELSE 'Weekday' END AS day_type, {_CORE},
  {r2('avg(amount)')} AS avg_amount
FROM t GROUP BY 1"""


def device_type_fraud_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud volume, rate and mean amount per device type, riskiest first."""
    return R.device_type_fraud_analysis(inputs.cleaned(spark, data_dir, "device_type", "amount", "is_fraud"))


DEVICE_TYPE_FRAUD_ANALYSIS_SQL = f"""WITH {CLEAN_CTE}
SELECT device_type, {_CORE}, {r2('avg(amount)')} AS avg_amount
FROM t GROUP BY device_type
ORDER BY fraud_rate_pct DESC, device_type NULLS FIRST"""


def customer_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per card holder spend, international use, fraud, mean score and tier."""
    return R.customer_risk_profile(inputs.transactions(spark, data_dir), inputs.cardholders(spark, data_dir))


CUSTOMER_RISK_PROFILE_SQL = f"""WITH {SCORED_CTE},
per AS (
  SELECT customer_id, count(*) AS transaction_count, avg(amount) AS avg_transaction,
    max(amount) AS max_transaction,
    CAST(sum(CASE WHEN location = 'International' THEN 1 ELSE 0 END) AS BIGINT) AS intl_transactions,
    CAST(sum(is_fraud) AS BIGINT) AS fraud_count, avg(risk_score) AS avg_score
  FROM tx GROUP BY customer_id
)
SELECT per.customer_id, c.customer_name, transaction_count, {r2('avg_transaction')} AS avg_transaction,
  {r2('max_transaction')} AS max_transaction, intl_transactions, fraud_count,
  {r2('avg_score')} AS avg_risk_score,
  CASE WHEN avg_score > 60 THEN 'High Risk' WHEN avg_score > 30 THEN 'Medium Risk' ELSE 'Low Risk' END
    AS risk_category
FROM per JOIN cardholders c ON per.customer_id = c.customer_id
ORDER BY avg_risk_score DESC, per.customer_id"""


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, fraud, distinct card holders and the time range covered."""
    return R.dataset_summary(inputs.cleaned(spark, data_dir, "customer_id", "transaction_date", "is_fraud"))


DATASET_SUMMARY_SQL = f"""WITH {CLEAN_CTE}
SELECT {_CORE}, count(DISTINCT customer_id) AS distinct_customers,
  min(transaction_date) AS first_transaction, max(transaction_date) AS last_transaction
FROM t"""


def fraud_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud payments per merchant category, most common first."""
    return R.fraud_category_counts(inputs.cleaned(spark, data_dir, "merchant_category", "is_fraud"))


FRAUD_CATEGORY_COUNTS_SQL = f"""WITH {CLEAN_CTE}
SELECT merchant_category, count(*) AS fraud_count FROM t WHERE is_fraud = 1
GROUP BY merchant_category ORDER BY fraud_count DESC, merchant_category NULLS FIRST"""


# ------------------------------------------------------------------ insights


def high_value_fraud_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much fraud sits above the 95th percentile of amount."""
    t = inputs.cleaned(spark, data_dir, "amount", "is_fraud").checkpoint()
    (q,) = exact_percentiles(t, "amount", [0.95])
    return R.high_value_fraud_share(t, q)


HIGH_VALUE_FRAUD_SHARE_SQL = f"""WITH {CLEAN_CTE},
q AS (SELECT quantile_cont(amount, 0.95) AS q FROM t),
s AS (SELECT CASE WHEN amount > q THEN 'high_amount' ELSE 'other' END AS segment, is_fraud FROM t, q),
tot AS (SELECT sum(is_fraud) AS f FROM t)
SELECT segment, count(*) AS rows, CAST(sum(is_fraud) AS BIGINT) AS fraud_count,
  {pct('sum(is_fraud)', 'count(*)')} AS fraud_rate_pct,
  CASE WHEN max(tot.f) > 0 THEN {pct('sum(is_fraud)', 'max(tot.f)')} END AS share_of_fraud_pct
FROM s, tot GROUP BY segment"""


def rapid_fraud_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much fraud follows the holder's previous payment within ten minutes."""
    return R.rapid_fraud_share(
        with_previous(inputs.cleaned(spark, data_dir, "customer_id", "transaction_date", "is_fraud")), 10.0
    )


RAPID_FRAUD_SHARE_SQL = f"""WITH {GAP_CTE},
s AS (SELECT CASE WHEN gap_micros < 600000000 THEN 'rapid' ELSE 'other' END AS segment, is_fraud FROM g),
tot AS (SELECT sum(is_fraud) AS f FROM t)
SELECT segment, count(*) AS rows, CAST(sum(is_fraud) AS BIGINT) AS fraud_count,
  {pct('sum(is_fraud)', 'count(*)')} AS fraud_rate_pct,
  CASE WHEN max(tot.f) > 0 THEN {pct('sum(is_fraud)', 'max(tot.f)')} END AS share_of_fraud_pct
FROM s, tot GROUP BY segment"""


def intl_night_risk_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate of international night payments against all others."""
    return R.intl_night_risk_ratio(inputs.cleaned(spark, data_dir, "transaction_date", "location", "is_fraud"))


INTL_NIGHT_RISK_RATIO_SQL = f"""WITH {CLEAN_CTE},
s AS (SELECT coalesce(location = 'International' AND hour < 6, false) AS n, is_fraud FROM t),
a AS (
  SELECT count(*) FILTER (WHERE n) AS intl_night_rows, sum(is_fraud) FILTER (WHERE n) AS f1,
    count(*) FILTER (WHERE NOT n) AS other_rows, sum(is_fraud) FILTER (WHERE NOT n) AS f2
  FROM s
)
SELECT intl_night_rows, {pct('f1', 'intl_night_rows')} AS intl_night_fraud_rate_pct,
  other_rows, {pct('f2', 'other_rows')} AS other_fraud_rate_pct,
  {pct('f1', 'intl_night_rows')} / NULLIF({pct('f2', 'other_rows')}, 0) AS risk_ratio
FROM a"""


def fraud_by_hour_and_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud volume and rate per hour crossed with location."""
    return R.fraud_by_hour_and_location(inputs.cleaned(spark, data_dir, "transaction_date", "location", "is_fraud"))


FRAUD_BY_HOUR_AND_LOCATION_SQL = f"""WITH {CLEAN_CTE}
SELECT location, hour, {_CORE} FROM t GROUP BY location, hour ORDER BY location NULLS FIRST, hour"""


# ------------------------------------------------------------------- alerts


def latest_alert_per_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current review state of each alerted payment."""
    return R.latest_alert_per_transaction(inputs.fraud_alerts(spark, data_dir))


LATEST_ALERT_PER_TRANSACTION_SQL = """SELECT transaction_id, alert_id, customer_id, amount, alert_date, status,
  reviewed_by, alert_count
FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY alert_date DESC, alert_id DESC) AS rn,
    count(*) OVER (PARTITION BY transaction_id) AS alert_count
  FROM fraud_alerts
) WHERE rn = 1"""


def alert_outcome_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current alert outcomes per merchant category, with fraud labels."""
    return R.alert_outcome_by_category(
        inputs.cleaned(spark, data_dir, "merchant_category", "amount", "is_fraud"), inputs.fraud_alerts(spark, data_dir)
    )


ALERT_OUTCOME_BY_CATEGORY_SQL = f"""WITH {CLEAN_CTE},
cur AS (
  SELECT transaction_id, status FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY alert_date DESC, alert_id DESC) AS rn
    FROM fraud_alerts) WHERE rn = 1
)
SELECT t.merchant_category, cur.status, count(*) AS alerted_payments,
  CAST(count(*) FILTER (WHERE t.is_fraud = 1) AS BIGINT) AS fraud_labelled, sum(t.amount) AS alerted_amount
FROM t JOIN cur ON t.transaction_id = cur.transaction_id
GROUP BY t.merchant_category, cur.status"""


def reviewer_confirmation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewer: closed and confirmed alerts and agreement with labels."""
    return R.reviewer_confirmation_rate(inputs.fraud_alerts(spark, data_dir), inputs.payments(spark, data_dir))


REVIEWER_CONFIRMATION_RATE_SQL = f"""WITH p AS (SELECT DISTINCT transaction_id, is_fraud FROM payments),
c AS (
  SELECT a.reviewed_by, a.status, p.transaction_id IS NOT NULL AS found, p.is_fraud
  FROM fraud_alerts a LEFT JOIN p ON a.transaction_id = p.transaction_id
  WHERE a.reviewed_by IS NOT NULL AND a.status IN ('Confirmed', 'False Positive')
),
agg AS (
  SELECT reviewed_by, count(*) AS closed, count(*) FILTER (WHERE status = 'Confirmed') AS confirmed,
    count(*) FILTER (WHERE found) AS matched,
    count(*) FILTER (WHERE found AND ((status = 'Confirmed') = (is_fraud = 1))) AS agreed
  FROM c GROUP BY reviewed_by
)
SELECT reviewed_by, closed, confirmed, {pct('confirmed', 'closed')} AS confirmed_pct, matched, agreed,
  {pct('agreed', 'matched')} AS agreement_pct
FROM agg"""


def alert_latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long after the payment alerts are raised, per status."""
    return R.alert_latency_summary(inputs.fraud_alerts(spark, data_dir), inputs.payments(spark, data_dir))


ALERT_LATENCY_SUMMARY_SQL = """WITH p AS (
  SELECT DISTINCT transaction_id, transaction_date FROM payments WHERE transaction_date IS NOT NULL
),
l AS (
  SELECT a.status, date_diff('microsecond', p.transaction_date, a.alert_date) / 60000000.0 AS latency
  FROM fraud_alerts a JOIN p ON a.transaction_id = p.transaction_id
)
SELECT status, count(*) AS alerts, avg(latency) AS avg_latency_minutes, max(latency) AS max_latency_minutes,
  count(*) FILTER (WHERE latency > 1440) AS late_alerts
FROM l GROUP BY status"""


def alerts_without_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts naming a payment that the payments table does not hold."""
    return R.alerts_without_payment(inputs.fraud_alerts(spark, data_dir), inputs.payments(spark, data_dir))


ALERTS_WITHOUT_PAYMENT_SQL = """SELECT alert_id, transaction_id, customer_id, alert_date, status, reviewed_by
FROM fraud_alerts a
WHERE NOT EXISTS (SELECT 1 FROM payments p WHERE p.transaction_id = a.transaction_id)"""


def payments_without_cardholder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paying card holders without a cardholders row, with their volume."""
    return R.payments_without_cardholder(
        inputs.cleaned(spark, data_dir, "customer_id", "amount", "is_fraud"), inputs.cardholders(spark, data_dir)
    )


PAYMENTS_WITHOUT_CARDHOLDER_SQL = f"""WITH {CLEAN_CTE}
SELECT customer_id, count(*) AS transactions, CAST(sum(is_fraud) AS BIGINT) AS fraud_count,
  sum(amount) AS total_amount
FROM t WHERE customer_id NOT IN (SELECT customer_id FROM cardholders WHERE customer_id IS NOT NULL)
GROUP BY customer_id"""


def customer_velocity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per card holder, the busiest clock hour and day by payment count."""
    return R.customer_velocity_profile(inputs.cleaned(spark, data_dir, "customer_id", "transaction_date"))


CUSTOMER_VELOCITY_PROFILE_SQL = f"""WITH {CLEAN_CTE},
h AS (SELECT customer_id, date_trunc('hour', transaction_date) AS hs, count(*) AS n FROM t GROUP BY 1, 2),
d AS (SELECT customer_id, CAST(hs AS DATE) AS day, sum(n) AS n_day, max(n) AS n_hour FROM h GROUP BY 1, 2)
SELECT customer_id, CAST(sum(n_day) AS BIGINT) AS transactions, count(*) AS active_days,
  CAST(max(n_hour) AS BIGINT) AS max_payments_per_hour, CAST(max(n_day) AS BIGINT) AS max_payments_per_day
FROM d GROUP BY customer_id"""


def merchant_category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly fraud rate per merchant category with its week-on-week change."""
    return R.merchant_category_drift(
        inputs.cleaned(spark, data_dir, "merchant_category", "transaction_date", "is_fraud")
    )


MERCHANT_CATEGORY_DRIFT_SQL = f"""WITH {CLEAN_CTE},
w AS (
  SELECT merchant_category, date_trunc('week', transaction_date) AS week, count(*) AS total_transactions,
    CAST(sum(is_fraud) AS BIGINT) AS fraud_count
  FROM t GROUP BY 1, 2
),
r AS (SELECT *, {pct('fraud_count', 'total_transactions')} AS rate FROM w)
SELECT merchant_category, CAST(week AS DATE) AS week_start, total_transactions, fraud_count,
  rate AS fraud_rate_pct, rate - lag(rate) OVER (PARTITION BY merchant_category ORDER BY week) AS rate_change_pct
FROM r"""


def alert_backlog_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open alerts per age band, to size the review queue."""
    return R.alert_backlog_age(inputs.fraud_alerts(spark, data_dir))


ALERT_BACKLOG_AGE_SQL = """WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY alert_date DESC, alert_id DESC) AS rn
    FROM fraud_alerts) WHERE rn = 1
),
a AS (SELECT max(alert_date) AS as_of FROM fraud_alerts),
o AS (
  SELECT cur.*, date_diff('microsecond', alert_date, as_of) / 86400000000.0 AS age FROM cur, a
  WHERE status = 'Pending'
)
SELECT CASE WHEN age < 1 THEN 'under 1 day' WHEN age < 7 THEN '1 to 7 days' WHEN age < 30 THEN '7 to 30 days'
  ELSE '30 days or more' END AS age_band,
  count(*) AS open_alerts, sum(amount) AS open_amount, count(DISTINCT customer_id) AS customers
FROM o GROUP BY 1"""
