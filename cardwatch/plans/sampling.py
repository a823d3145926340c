"""Exact samples, ranked extremes and stand-in fraud labels as jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import labels as L
from cardwatch.operators.selection import rank_rows
from cardwatch.operators.sequence import with_previous
from cardwatch.plans import inputs
from cardwatch.plans.sql_parts import CLEAN_CTE, GAP_CTE, u_bits
from cardwatch.sources import sinks
from cardwatch.sources.workspace import output_path

# n = floor(4% of N) and the pick quotas, in DuckDB integer arithmetic.
_QUOTAS = """n AS (SELECT count(*) AS n FROM t),
q AS (SELECT (4 * n) // 100 AS target, ((4 * n) // 100) * 4 // 10 AS q_high,
             ((4 * n) // 100) * 3 // 10 AS q_rapid, ((4 * n) // 100) * 2 // 10 AS q_intl FROM n)"""

_HIGH = f"""pool AS (
  SELECT t.*, row_number() OVER (ORDER BY amount DESC, transaction_id) AS rn FROM t WHERE amount IS NOT NULL
),
high AS (
  SELECT * FROM (
    SELECT pool.*, row_number() OVER (ORDER BY {u_bits('high', 'transaction_id')}, transaction_id) AS r2
    FROM pool, q WHERE rn <= 3 * q.q_high
  ), q WHERE r2 <= q.q_high
)"""

_RAPID = f"""rapid AS (
  SELECT * FROM (
    SELECT g.*, row_number() OVER (ORDER BY {u_bits('rapid', 'transaction_id')}, transaction_id) AS r2
    FROM g WHERE gap_micros < 600000000
  ), q WHERE r2 <= q.q_rapid
)"""

_INTL = f"""intl AS (
  SELECT * FROM (
    SELECT t.*, row_number() OVER (ORDER BY {u_bits('intl', 'transaction_id')}, transaction_id) AS r2
    FROM t WHERE location = 'International' AND hour < 6
  ), q WHERE r2 <= q.q_intl
)"""

_FILL = f"""picked AS (
  SELECT transaction_id FROM high UNION SELECT transaction_id FROM rapid UNION SELECT transaction_id FROM intl
),
fill AS (
  SELECT * FROM (
    SELECT t.transaction_id,
      row_number() OVER (ORDER BY {u_bits('fill', 't.transaction_id')}, t.transaction_id) AS r2
    FROM t WHERE t.transaction_id NOT IN (SELECT transaction_id FROM picked)
  ), q WHERE r2 <= q.target - (SELECT count(*) FROM picked)
)"""


def _n(t: DataFrame) -> int:
    return t.count()


def pick_high_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fixed-size random draw from the largest payments."""
    t = inputs.cleaned(spark, data_dir, "customer_id", "amount").checkpoint()
    return t.filter(L.high_amount_flag(t, _n(t))).select("transaction_id", "customer_id", "amount")


PICK_HIGH_AMOUNT_SQL = f"""WITH {CLEAN_CTE}, {_QUOTAS}, {_HIGH}
SELECT transaction_id, customer_id, amount FROM high"""


def pick_rapid(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fixed-size random draw from payments within ten minutes of the
    holder's previous payment."""
    tg = with_previous(inputs.cleaned(spark, data_dir, "customer_id", "transaction_date")).checkpoint()
    return tg.filter(L.rapid_flag(tg, _n(tg))).select("transaction_id", "customer_id", "minutes_since_last")


PICK_RAPID_SQL = f"""WITH {GAP_CTE}, {_QUOTAS}, {_RAPID}
SELECT transaction_id, customer_id, gap_micros / 60000000.0 AS minutes_since_last FROM rapid"""


def pick_odd_hour_international(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fixed-size random draw from international payments before 6 a.m."""
    t = inputs.cleaned(spark, data_dir, "customer_id", "transaction_date", "location").checkpoint()
    return t.filter(L.intl_flag(t, _n(t))).select("transaction_id", "customer_id", "transaction_date")


PICK_ODD_HOUR_INTERNATIONAL_SQL = f"""WITH {CLEAN_CTE}, {_QUOTAS}, {_INTL}
SELECT transaction_id, customer_id, transaction_date FROM intl"""


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.label_by_quota(inputs.cleaned(spark, data_dir))


def pick_remainder(spark: SparkSession, data_dir: str) -> DataFrame:
    """The uniform top-up that brings the stand-in labels to their target."""
    return _labelled(spark, data_dir).filter(F.col("fill")).select("transaction_id")


PICK_REMAINDER_SQL = f"""WITH {GAP_CTE}, {_QUOTAS}, {_HIGH}, {_RAPID}, {_INTL}, {_FILL}
SELECT transaction_id FROM fill"""


def label_by_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly 4% of payments labelled fraud by the quota picks; writes the
    labelled transactions table (the cleaned payments with label and pick)."""
    labelled = _labelled(spark, data_dir).drop(
        "high", "rapid", "intl", "fill", "previous_transaction_id", "previous_transaction_date",
        "gap_micros", "minutes_since_last",
    )
    path = output_path(spark, data_dir, "labelled_transactions")
    sinks.write_table(labelled, path)
    return sinks.read_table(spark, path).select("transaction_id", "label", "pick")


LABEL_BY_QUOTA_SQL = f"""WITH {GAP_CTE}, {_QUOTAS}, {_HIGH}, {_RAPID}, {_INTL}, {_FILL}
SELECT t.transaction_id,
  CAST(CASE WHEN h.transaction_id IS NOT NULL OR r.transaction_id IS NOT NULL OR i.transaction_id IS NOT NULL
            OR f.transaction_id IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS label,
  CASE WHEN h.transaction_id IS NOT NULL THEN 'high' WHEN r.transaction_id IS NOT NULL THEN 'rapid'
       WHEN i.transaction_id IS NOT NULL THEN 'intl' WHEN f.transaction_id IS NOT NULL THEN 'fill' END AS pick
FROM t
LEFT JOIN high h ON t.transaction_id = h.transaction_id
LEFT JOIN rapid r ON t.transaction_id = r.transaction_id
LEFT JOIN intl i ON t.transaction_id = i.transaction_id
LEFT JOIN fill f ON t.transaction_id = f.transaction_id"""


def exact_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """An exact, repeatable 1% simple random sample of payments."""
    return L.exact_sample(inputs.cleaned(spark, data_dir, "customer_id", "transaction_date", "amount", "is_fraud")).select(
        "transaction_id", "customer_id", "transaction_date", "amount", "is_fraud"
    )


EXACT_SAMPLE_SQL = f"""WITH {CLEAN_CTE}, n AS (SELECT count(*) AS n FROM t)
SELECT transaction_id, customer_id, transaction_date, amount, is_fraud FROM (
  SELECT t.*, row_number() OVER (ORDER BY {u_bits('sample', 'transaction_id')}, transaction_id) AS rn FROM t
), n WHERE rn <= n.n // 100"""


def largest_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest 1% of payments by amount, ranked 1..n."""
    t = inputs.cleaned(spark, data_dir, "customer_id", "amount").checkpoint()
    n = _n(t) // 100
    top = t.filter(L.largest_condition(t, n))
    return rank_rows(top, -F.col("amount"), "transaction_id", "amount_rank").select(
        "transaction_id", "customer_id", "amount", "amount_rank"
    )


LARGEST_AMOUNTS_SQL = f"""WITH {CLEAN_CTE}, n AS (SELECT count(*) AS n FROM t)
SELECT transaction_id, customer_id, amount, amount_rank FROM (
  SELECT transaction_id, customer_id, amount,
    row_number() OVER (ORDER BY amount DESC, transaction_id) AS amount_rank
  FROM t WHERE amount IS NOT NULL
), n WHERE amount_rank <= n.n // 100"""
