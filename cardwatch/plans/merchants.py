"""Jobs on merchants, each with the SQL that states its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.operators import merchants as M
from cardwatch.plans import inputs
from cardwatch.plans.sql_parts import CLEAN_CTE, pct
from cardwatch.sources.tables import read_merchants, read_payment_merchants


def merchant_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud volume, rate and amount per merchant, most fraud first."""
    return M.merchant_risk_profile(
        inputs.cleaned(spark, data_dir, "customer_id", "amount", "is_fraud"),
        read_payment_merchants(spark, data_dir),
        read_merchants(spark, data_dir),
    )


MERCHANT_RISK_PROFILE_SQL = f"""WITH {CLEAN_CTE},
p AS (
  SELECT merchant_id, count(*) AS total_transactions, CAST(sum(is_fraud) AS BIGINT) AS fraud_count,
    coalesce(sum(amount) FILTER (WHERE is_fraud = 1), 0.0) AS total_fraud_amount,
    count(DISTINCT customer_id) AS distinct_customers
  FROM t LEFT JOIN payment_merchants USING (transaction_id) GROUP BY merchant_id
)
SELECT p.merchant_id, merchant_name,
  CASE lower(trim(merchant_category))
    WHEN 'retail' THEN 'Retail' WHEN 'online' THEN 'Online' WHEN 'restaurant' THEN 'Restaurant'
    WHEN 'gas station' THEN 'Gas Station' WHEN 'travel' THEN 'Travel' WHEN 'grocery' THEN 'Grocery'
  END AS merchant_category,
  total_transactions, fraud_count, {pct('fraud_count', 'total_transactions')} AS fraud_rate_pct,
  total_fraud_amount, distinct_customers
FROM p LEFT JOIN merchants ON p.merchant_id = merchants.merchant_id
ORDER BY fraud_count DESC, p.merchant_id NULLS FIRST"""


def first_merchant_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of each visit of a card holder to a merchant, and how many
    merchants the holder knew before it."""
    return M.first_merchant_visits(
        inputs.cleaned(spark, data_dir, "customer_id", "transaction_date"), read_payment_merchants(spark, data_dir)
    )


FIRST_MERCHANT_VISITS_SQL = f"""WITH {CLEAN_CTE},
v AS (
  SELECT transaction_id, customer_id, merchant_id, transaction_date,
    row_number() OVER (PARTITION BY customer_id, merchant_id ORDER BY transaction_date, transaction_id) AS visit_number
  FROM t JOIN payment_merchants USING (transaction_id) WHERE merchant_id IS NOT NULL
)
SELECT transaction_id, customer_id, merchant_id, visit_number,
  count(*) FILTER (WHERE visit_number = 1) OVER (
    PARTITION BY customer_id ORDER BY transaction_date, transaction_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS known_merchants
FROM v"""


def common_point_of_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants where many card holders paid shortly before their first fraud."""
    return M.common_point_of_purchase(
        inputs.cleaned(spark, data_dir, "customer_id", "transaction_date", "is_fraud"),
        read_payment_merchants(spark, data_dir),
        read_merchants(spark, data_dir),
    )


COMMON_POINT_OF_PURCHASE_SQL = f"""WITH {CLEAN_CTE},
h AS (SELECT customer_id, min(transaction_date) FILTER (WHERE is_fraud = 1) AS f FROM t GROUP BY customer_id),
seen AS (
  SELECT merchant_id, customer_id, max(transaction_date) AS last_paid, any_value(f) AS f
  FROM t JOIN payment_merchants USING (transaction_id) JOIN h USING (customer_id)
  WHERE merchant_id IS NOT NULL AND (f IS NULL OR transaction_date < f)
  GROUP BY merchant_id, customer_id
),
m AS (
  SELECT merchant_id, count(*) AS cards_seen,
    count(*) FILTER (WHERE date_diff('microsecond', last_paid, f) <= 30 * 86400000000) AS cards_hit
  FROM seen GROUP BY merchant_id
)
SELECT m.merchant_id, merchant_name, cards_seen, cards_hit, {pct('cards_hit', 'cards_seen')} AS hit_pct,
  CAST(cards_hit - cards_seen * (SELECT sum(cards_hit) / sum(cards_seen) FROM m) AS DOUBLE) AS excess_hits
FROM m LEFT JOIN merchants ON m.merchant_id = merchants.merchant_id
ORDER BY excess_hits DESC, m.merchant_id"""
