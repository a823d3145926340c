"""Jobs that clean, enrich and store the payment feed.

Each job reads the raw tables of a data folder and, where it stores a
result, writes under the session's checkpoint folder (see
``cardwatch.sources.workspace``); the returned DataFrame is the stored table
read back, so callers see exactly what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch import schemas
from cardwatch.operators import cleaning, enrich
from cardwatch.operators import features
from cardwatch.operators.selection import exact_percentiles
from cardwatch.operators.sequence import burst_sessions, with_previous
from cardwatch.plans import inputs
from cardwatch.plans.sql_parts import CLEAN_CTE, GAP_CTE, SCORED_CTE, u
from cardwatch.sources import sinks
from cardwatch.sources.versions import publish
from cardwatch.sources.workspace import output_path


def prepare_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, clean, enrich and score payments; write the transactions
    table (replacing the previous version), the quarantine of unusable rows
    and a CSV export with microsecond timestamps."""
    payments = inputs.payments(spark, data_dir)
    table = output_path(spark, data_dir, "transactions")
    sinks.write_table(enrich.prepare(payments), table)
    sinks.write_table(cleaning.rejected(payments), output_path(spark, data_dir, "quarantine", "payments"))
    stored = sinks.read_table(spark, table, schemas.TRANSACTIONS)
    sinks.export_csv(stored, output_path(spark, data_dir, "exports", "prepared_transactions_csv"))
    return stored


PREPARE_TRANSACTIONS_SQL = f"WITH {SCORED_CTE} SELECT * FROM tx"


def validate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that lack their customer or time, each transaction once, with
    the reason; written to the quarantine table."""
    path = output_path(spark, data_dir, "quarantine", "validation")
    sinks.write_table(cleaning.rejected(inputs.payments(spark, data_dir)), path)
    return sinks.read_table(spark, path)


VALIDATE_PAYMENTS_SQL = """SELECT DISTINCT *,
  CASE WHEN customer_id IS NULL THEN 'missing customer_id' ELSE 'missing transaction_date' END AS reason
FROM payments WHERE customer_id IS NULL OR transaction_date IS NULL"""


def dedupe_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivered payment once, all columns unchanged."""
    return cleaning.dedupe_payments(inputs.payments(spark, data_dir))


DEDUPE_PAYMENTS_SQL = "SELECT DISTINCT * FROM payments"


def normalize_payment_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each raw category text maps to its canonical value, with counts."""
    return cleaning.text_mapping_profile(inputs.payments(spark, data_dir))


def _canon(c: str) -> str:
    cases = {
        "merchant_category": "WHEN 'retail' THEN 'Retail' WHEN 'online' THEN 'Online' WHEN 'restaurant' THEN 'Restaurant'"
        " WHEN 'gas station' THEN 'Gas Station' WHEN 'travel' THEN 'Travel' WHEN 'grocery' THEN 'Grocery'",
        "location": "WHEN 'domestic' THEN 'Domestic' WHEN 'international' THEN 'International'",
        "device_type": "WHEN 'pos' THEN 'POS' WHEN 'online' THEN 'Online' WHEN 'mobile' THEN 'Mobile'",
    }
    return f"CASE lower(trim(raw_value)) {cases[c]} END"


NORMALIZE_PAYMENT_TEXT_SQL = "WITH d AS (SELECT DISTINCT * FROM payments)\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, raw_value, {_canon(c)} AS canonical_value, count(*) AS row_count "
    f"FROM (SELECT {c} AS raw_value FROM d) GROUP BY raw_value"
    for c in ("merchant_category", "location", "device_type")
)


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequencies of each cleaned category value, most common first."""
    return cleaning.category_value_counts(
        inputs.cleaned(spark, data_dir, "merchant_category", "location", "device_type")
    )


CATEGORY_VALUE_COUNTS_SQL = f"WITH {CLEAN_CTE},\nn AS (SELECT count(*) AS n FROM t)\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS row_count, count(*) * 100.0 / max(n.n) AS share_pct "
    f"FROM t, n GROUP BY {c}"
    for c in ("merchant_category", "location", "device_type")
)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour, day of week and weekend flag of every payment with a time."""
    timed = inputs.payments(spark, data_dir).filter(F.col("transaction_date").isNotNull())
    p = cleaning.dedupe_payments(timed, ["transaction_date"])
    return enrich.calendar_features(p).select("transaction_id", "transaction_date", "hour", "day_of_week", "is_weekend")


CALENDAR_FEATURES_SQL = """SELECT DISTINCT transaction_id, transaction_date,
  CAST(hour(transaction_date) AS INTEGER) AS hour, CAST(isodow(transaction_date) - 1 AS INTEGER) AS day_of_week,
  CAST(CASE WHEN isodow(transaction_date) IN (6, 7) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend
FROM payments WHERE transaction_date IS NOT NULL"""


def customer_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each holder's mean, sample deviation and count of amounts, on every row."""
    t = inputs.cleaned(spark, data_dir, "customer_id", "amount")
    return enrich.customer_baseline(t).select(
        "transaction_id", "customer_id", "avg_amount", "std_amount", "transaction_count"
    )


CUSTOMER_BASELINE_SQL = f"WITH {SCORED_CTE} SELECT transaction_id, customer_id, avg_amount, std_amount, transaction_count FROM tx"


def risk_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 0-100 rule score of every usable payment."""
    return inputs.transactions(spark, data_dir).select("transaction_id", "customer_id", "risk_score")


RISK_SCORING_SQL = f"WITH {SCORED_CTE} SELECT transaction_id, customer_id, risk_score FROM tx"


def customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """A placeholder customer table derived from the payments alone."""
    return enrich.customer_dimension(inputs.cleaned(spark, data_dir, "customer_id", "transaction_date"))


CUSTOMER_DIMENSION_SQL = f"""WITH {CLEAN_CTE},
a AS (SELECT max(transaction_date) AS as_of FROM t)
SELECT customer_id, 'Customer_' || CAST(customer_id AS VARCHAR) AS customer_name,
  'customer' || CAST(customer_id AS VARCHAR) || '@email.com' AS email,
  as_of - to_days(CAST(180 + floor(916 * {u('signup', 'customer_id')}) AS INTEGER)) AS signup_date
FROM (SELECT DISTINCT customer_id FROM t), a"""


def build_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One stand-in alert per fraud payment; writes the alerts table and a
    wide export with all transaction columns."""
    tx = inputs.transactions(spark, data_dir)
    path = output_path(spark, data_dir, "stand_in_alerts")
    sinks.write_table(enrich.build_alerts(tx), path)
    sinks.export_csv(enrich.build_alerts(tx, wide=True), output_path(spark, data_dir, "exports", "stand_in_alerts_csv"))
    return sinks.read_table(spark, path)


BUILD_ALERTS_SQL = f"""WITH {CLEAN_CTE}
SELECT transaction_id, customer_id, amount, transaction_date AS alert_date,
  CASE WHEN {u('status', 'transaction_id')} < 0.3 THEN 'Pending'
       WHEN {u('status', 'transaction_id')} < 0.8 THEN 'Confirmed' ELSE 'False Positive' END AS status,
  CASE WHEN {u('reviewer', 'transaction_id')} < 1.0 / 3 THEN 'System'
       WHEN {u('reviewer', 'transaction_id')} < 2.0 / 3 THEN 'Analyst_1' ELSE 'Analyst_2' END AS reviewed_by
FROM t WHERE is_fraud = 1"""


RISK_TABLES = "table_name string, row_count bigint, table_columns int, csv_rows bigint, csv_columns int, distinct_customers bigint"


def build_risk_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions, customers and fraud alerts from raw payments, each stored
    and exported as CSV, with a line on each.

    The three tables and their exports are one version: readers see all of the
    old or all of the new. The alerts' export is wide, with all transaction columns."""
    payments = inputs.payments(spark, data_dir)
    sinks.write_table(cleaning.rejected(payments), output_path(spark, data_dir, "quarantine", "risk_tables"))

    def write(folder: str) -> None:
        enrich.prepare(payments).write.parquet(f"{folder}/transactions")
        tx = spark.read.schema(schemas.TRANSACTIONS).parquet(f"{folder}/transactions")
        enrich.customer_dimension(tx).write.parquet(f"{folder}/customers")
        enrich.build_alerts(tx).write.parquet(f"{folder}/fraud_alerts")
        for name in ("transactions", "customers"):
            sinks.export_csv(spark.read.parquet(f"{folder}/{name}"), f"{folder}/csv/{name}")
        sinks.export_csv(enrich.build_alerts(tx, wide=True), f"{folder}/csv/fraud_alerts")

    folder = publish(spark, output_path(spark, data_dir, "risk_tables"), write)
    rows = []
    for name in ("transactions", "customers", "fraud_alerts"):
        table, csv = spark.read.parquet(f"{folder}/{name}"), sinks.read_csv(spark, f"{folder}/csv/{name}")
        n, customers = table.agg(F.count("*"), F.count_distinct("customer_id")).first()
        rows.append((name, n, len(table.columns), csv.count(), len(csv.columns), customers))
    return spark.createDataFrame(rows, RISK_TABLES)


BUILD_RISK_TABLES_SQL = f"""WITH {CLEAN_CTE},
n AS (SELECT count(*) AS n, count(DISTINCT customer_id) AS c, count(*) FILTER (WHERE is_fraud = 1) AS f,
  count(DISTINCT customer_id) FILTER (WHERE is_fraud = 1) AS fc FROM t)
SELECT 'transactions' AS table_name, n AS row_count, 15 AS table_columns, n AS csv_rows, 15 AS csv_columns, c AS distinct_customers FROM n
UNION ALL SELECT 'customers', c, 4, c, 4, c FROM n
UNION ALL SELECT 'fraud_alerts', f, 6, f, 18, fc FROM n"""


def assign_weighted_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each payment to POS, Online or Mobile by fixed weights."""
    return enrich.assign_weighted(cleaning.dedupe_payments(inputs.payments(spark, data_dir), []))


ASSIGN_WEIGHTED_CATEGORY_SQL = f"""SELECT transaction_id,
  CASE WHEN {u('device', 'transaction_id')} < 0.5 THEN 'POS'
       WHEN {u('device', 'transaction_id')} < 0.8 THEN 'Online' ELSE 'Mobile' END AS assigned
FROM (SELECT DISTINCT transaction_id FROM payments)"""


def export_transactions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export prepared transactions as CSV and read the export back."""
    path = output_path(spark, data_dir, "exports", "transactions_csv")
    sinks.export_csv(inputs.transactions(spark, data_dir), path)
    return sinks.read_csv(spark, path, schemas.TRANSACTIONS)


EXPORT_TRANSACTIONS_CSV_SQL = PREPARE_TRANSACTIONS_SQL


def write_partitioned_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write prepared transactions partitioned by calendar day and read the
    table back."""
    path = output_path(spark, data_dir, "transactions_by_day")
    sinks.write_day_partitioned(inputs.transactions(spark, data_dir), path, "transaction_date")
    return sinks.read_table(spark, path)


WRITE_PARTITIONED_TRANSACTIONS_SQL = (
    f"WITH {SCORED_CTE} SELECT *, CAST(transaction_date AS DATE) AS transaction_day FROM tx"
)


def amount_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median, 95th and 99th percentiles of payment amounts."""
    t = inputs.cleaned(spark, data_dir, "amount").checkpoint()
    p50, p95, p99 = exact_percentiles(t, "amount", [0.5, 0.95, 0.99])
    return spark.createDataFrame(
        [(p50, p95, p99)], "p50_amount double, p95_amount double, p99_amount double"
    )


AMOUNT_QUANTILE_SQL = f"""WITH {CLEAN_CTE}
SELECT quantile_cont(amount, 0.5) AS p50_amount, quantile_cont(amount, 0.95) AS p95_amount,
  quantile_cont(amount, 0.99) AS p99_amount FROM t"""


def high_amount_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag payments above the exact 95th percentile of amount."""
    t = inputs.cleaned(spark, data_dir, "amount").checkpoint()
    return features.high_amount_flag(t, features.high_amount_cutoff(t)).select("transaction_id", "is_high_amount")


HIGH_AMOUNT_FLAG_SQL = f"""WITH {CLEAN_CTE}, q AS (SELECT quantile_cont(amount, 0.95) AS q FROM t)
SELECT transaction_id, CAST(CASE WHEN amount > q THEN 1 ELSE 0 END AS INTEGER) AS is_high_amount FROM t, q"""


def previous_transaction_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment with its holder's previous payment and the gap."""
    return with_previous(inputs.cleaned(spark, data_dir, "customer_id", "transaction_date")).select(
        "transaction_id",
        "customer_id",
        "transaction_date",
        "previous_transaction_id",
        "previous_transaction_date",
        "minutes_since_last",
    )


PREVIOUS_TRANSACTION_GAP_SQL = f"""WITH {GAP_CTE}
SELECT transaction_id, customer_id, transaction_date, previous_transaction_id, previous_transaction_date,
  gap_micros / 60000000.0 AS minutes_since_last FROM g"""


def rapid_burst_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of two or more payments each under ten minutes apart."""
    return burst_sessions(
        inputs.cleaned(spark, data_dir, "customer_id", "transaction_date", "amount", "is_fraud"), minutes=10.0
    )


RAPID_BURST_SESSIONS_SQL = f"""WITH {GAP_CTE},
s AS (SELECT *, sum(CASE WHEN gap_micros IS NULL OR gap_micros >= 600000000 THEN 1 ELSE 0 END)
      OVER (PARTITION BY customer_id ORDER BY transaction_date, transaction_id) AS run FROM g),
r AS (
  SELECT customer_id, run, arg_min(transaction_id, (transaction_date, transaction_id)) AS first_transaction_id,
    min(transaction_date) AS burst_start, max(transaction_date) AS burst_end, count(*) AS payments,
    sum(amount) AS total_amount, CAST(sum(is_fraud) AS BIGINT) AS fraud_count
  FROM s GROUP BY customer_id, run
)
SELECT customer_id, first_transaction_id, burst_start, burst_end, payments, total_amount, fraud_count
FROM r WHERE payments >= 2"""
