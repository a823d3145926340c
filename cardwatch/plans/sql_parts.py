"""Building blocks of the reference SQL kept beside each job.

The SQL states in plain DuckDB what each job returns over the raw tables
(registered as views ``payments``, ``cardholders`` and ``fraud_alerts``); the
test suite runs it and compares. It is never used to compute results.
"""

from __future__ import annotations


def r2(x: str) -> str:
    """Two-place rounding with the same nudge as the Spark jobs."""
    return f"CAST(round(({x}) + sign({x}) * 1e-9, 2) AS DOUBLE)"


def pct(num: str, den: str) -> str:
    return f"(CAST({num} AS DOUBLE) * 100.0 / CAST(NULLIF({den}, 0) AS DOUBLE))"


def u_bits(salt: str, key: str) -> str:
    return f"CAST(('0x' || substr(md5('42:{salt}:' || CAST({key} AS VARCHAR)), 1, 13)) AS BIGINT)"


def u(salt: str, key: str) -> str:
    return f"({u_bits(salt, key)} / 4503599627370496.0)"


# T: usable payments, each transaction once, categories canonical, with
# calendar features.
CLEAN_CTE = """
t AS (
  SELECT DISTINCT
    transaction_id, customer_id, transaction_date, amount,
    CASE lower(trim(merchant_category))
      WHEN 'retail' THEN 'Retail' WHEN 'online' THEN 'Online' WHEN 'restaurant' THEN 'Restaurant'
      WHEN 'gas station' THEN 'Gas Station' WHEN 'travel' THEN 'Travel' WHEN 'grocery' THEN 'Grocery'
    END AS merchant_category,
    CASE lower(trim(location)) WHEN 'domestic' THEN 'Domestic' WHEN 'international' THEN 'International'
    END AS location,
    CASE lower(trim(device_type)) WHEN 'pos' THEN 'POS' WHEN 'online' THEN 'Online' WHEN 'mobile' THEN 'Mobile'
    END AS device_type,
    is_fraud,
    CAST(hour(transaction_date) AS INTEGER) AS hour,
    CAST(isodow(transaction_date) - 1 AS INTEGER) AS day_of_week,
    CAST(CASE WHEN isodow(transaction_date) IN (6, 7) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend
  FROM payments
  WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
)"""

# tx: T with per-customer baselines and the rule score.
SCORED_CTE = (
    CLEAN_CTE
    + """,
b AS (
  SELECT t.*,
    avg(amount) OVER (PARTITION BY customer_id) AS avg_amount,
    stddev_samp(amount) OVER (PARTITION BY customer_id) AS std_amount,
    count(amount) OVER (PARTITION BY customer_id) AS transaction_count
  FROM t
),
tx AS (
  SELECT transaction_id, customer_id, transaction_date, amount, merchant_category, location, device_type,
    hour, day_of_week, is_weekend, avg_amount, std_amount, CAST(transaction_count AS BIGINT) AS transaction_count,
    is_fraud,
    CAST((CASE WHEN amount > avg_amount + 2 * std_amount THEN 30 ELSE 0 END)
       + (CASE WHEN location = 'International' THEN 20 ELSE 0 END)
       + (CASE WHEN hour < 6 THEN 15 ELSE 0 END)
       + (CASE WHEN amount > 500 THEN 25 ELSE 0 END)
       + (CASE WHEN is_weekend = 1 THEN 10 ELSE 0 END) AS INTEGER) AS risk_score
  FROM b
)"""
)

# g: T with each row's previous row of the same customer.
GAP_CTE = (
    CLEAN_CTE
    + """,
g AS (
  SELECT t.*,
    lag(transaction_id) OVER w AS previous_transaction_id,
    lag(transaction_date) OVER w AS previous_transaction_date,
    date_diff('microsecond', lag(transaction_date) OVER w, transaction_date) AS gap_micros
  FROM t
  WINDOW w AS (PARTITION BY customer_id ORDER BY transaction_date, transaction_id)
)"""
)


def _codes(c: str, alias: str) -> str:
    return (
        f"{alias} AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code "
        f"FROM (SELECT DISTINCT {c} AS v FROM tx WHERE {c} IS NOT NULL))"
    )


FEATURE_NAMES = [
    "amount",
    "hour",
    "day_of_week",
    "is_weekend",
    "is_night",
    "is_business_hours",
    "merchant_category_encoded",
    "location_encoded",
    "device_type_encoded",
    "avg_amount",
    "std_amount",
    "transaction_count",
    "amount_zscore",
    "is_high_amount",
    "risk_score",
]

# f: prepared transactions with the seven derived model columns;
# fm: the fifteen features as doubles (NULL as 0) and the label.
FEATURES_CTE = (
    SCORED_CTE
    + ",\n"
    + ",\n".join(
        [
            _codes("merchant_category", "mc"),
            _codes("location", "lc"),
            _codes("device_type", "dc"),
        ]
    )
    + """,
hq AS (SELECT quantile_cont(amount, 0.95) AS q FROM tx),
f AS (
  SELECT tx.*, mc.code AS merchant_category_encoded, lc.code AS location_encoded, dc.code AS device_type_encoded,
    CAST(CASE WHEN hour >= 22 OR hour <= 5 THEN 1 ELSE 0 END AS INTEGER) AS is_night,
    CAST(CASE WHEN hour BETWEEN 9 AND 17 THEN 1 ELSE 0 END AS INTEGER) AS is_business_hours,
    (amount - avg_amount) / (std_amount + 0.00001) AS amount_zscore,
    CAST(CASE WHEN amount > hq.q THEN 1 ELSE 0 END AS INTEGER) AS is_high_amount
  FROM tx LEFT JOIN mc ON tx.merchant_category = mc.v LEFT JOIN lc ON tx.location = lc.v
    LEFT JOIN dc ON tx.device_type = dc.v, hq
),
fm AS (
  SELECT transaction_id, """
    + ", ".join(f"CAST(coalesce({c}, 0) AS DOUBLE) AS {c}" for c in FEATURE_NAMES)
    + """, is_fraud FROM f
)"""
)

# sp: the exact stratified 70/30 split of T.
SPLIT_CTE = (
    FEATURES_CTE
    + f""",
cls AS (SELECT is_fraud, count(*) AS n FROM t GROUP BY is_fraud),
want AS (SELECT (3 * sum(n) + 9) // 10 AS want FROM cls),
base AS (
  SELECT is_fraud, (3 * n) // 10 AS base,
    row_number() OVER (ORDER BY (3 * n) % 10 DESC, is_fraud DESC) AS pr FROM cls
),
quota AS (
  SELECT base.is_fraud, base.base + CASE WHEN pr <= want.want - (SELECT sum(base) FROM base) THEN 1 ELSE 0 END AS k
  FROM base, want
),
sp AS (
  SELECT t.transaction_id, t.is_fraud,
    CASE WHEN row_number() OVER (PARTITION BY t.is_fraud ORDER BY {u_bits('split', 't.transaction_id')}, t.transaction_id)
      <= quota.k THEN 'test' ELSE 'train' END AS split
  FROM t JOIN quota ON t.is_fraud = quota.is_fraud
),
pr AS (
  SELECT tx.transaction_id, tx.is_fraud, tx.risk_score / 100.0 AS fraud_probability,
    CAST(CASE WHEN tx.risk_score >= 30 THEN 1 ELSE 0 END AS INTEGER) AS fraud_prediction
  FROM tx JOIN sp ON tx.transaction_id = sp.transaction_id WHERE sp.split = 'test'
),
cm AS (
  SELECT count(*) FILTER (WHERE is_fraud = 0 AND fraud_prediction = 0) AS tn,
    count(*) FILTER (WHERE is_fraud = 0 AND fraud_prediction = 1) AS fp,
    count(*) FILTER (WHERE is_fraud = 1 AND fraud_prediction = 0) AS fn,
    count(*) FILTER (WHERE is_fraud = 1 AND fraud_prediction = 1) AS tp
  FROM pr
),
auc AS (
  SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN
    sum(pos * (coalesce(below, 0) + neg / 2.0)) / (sum(pos) * sum(neg)) END AS roc_auc
  FROM (
    SELECT s, pos, neg, sum(neg) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS below
    FROM (SELECT fraud_probability AS s, count(*) FILTER (WHERE is_fraud = 1) AS pos,
            count(*) FILTER (WHERE is_fraud = 0) AS neg FROM pr GROUP BY fraud_probability)
  )
)"""
)
