"""Enrichment of cleaned payments: calendar features, per-customer baselines,
rule-based risk scores, and tables derived from payments alone (a placeholder
customer dimension, weighted category routing, stand-in alerts)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.columns import flag, is_international, points, unit_hash
from cardwatch.operators.cleaning import canonicalize, with_customer_and_time
from cardwatch.schemas import PAYMENT_COLUMNS, TRANSACTION_COLUMNS

# Points of the five fixed risk rules.
OUTLIER_POINTS = 30
INTERNATIONAL_POINTS = 20
NIGHT_POINTS = 15
LARGE_AMOUNT_POINTS = 25
WEEKEND_POINTS = 10
LARGE_AMOUNT = 500.0
NIGHT_BEFORE_HOUR = 6


def calendar_features(df: DataFrame, ts: str = "transaction_date") -> DataFrame:
    """Add ``hour`` (0-23), ``day_of_week`` (Monday 0 .. Sunday 6) and
    ``is_weekend`` (days 5 and 6), all from the zone-less time as stored."""
    dow = F.weekday(F.col(ts))
    return df.withColumns(
        {
            "hour": F.hour(F.col(ts)).cast("int"),
            "day_of_week": dow.cast("int"),
            "is_weekend": flag(dow.isin(5, 6)),
        }
    )


# A customer with more rows than this (and than 1/MAX_HOT_KEYS of the table)
# is "hot": its baseline is broadcast to its rows instead of shuffled with them.
HOT_KEY_ROWS = 1_000_000
MAX_HOT_KEYS = 10_000


def baseline_columns(value: str = "amount") -> dict[str, Column]:
    """The aggregates that make up a baseline, by name."""
    return {"avg_amount": F.avg(value), "std_amount": F.stddev_samp(value), "transaction_count": F.count(value)}


def customer_stats(df: DataFrame, key: str = "customer_id", value: str = "amount") -> DataFrame:
    """Per-customer mean, sample deviation (NULL below two values) and count
    of non-null amounts. A plain aggregation: Spark combines partial sums on
    the map side, so a customer with a third of all rows still ships one
    partial row per task."""
    return df.groupBy(key).agg(*[stat.alias(name) for name, stat in baseline_columns(value).items()])


def attach_per_customer(
    df: DataFrame,
    per_customer: DataFrame,
    hot_key_rows: int = HOT_KEY_ROWS,
    max_hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Join ``per_customer`` (one row per customer of ``df``, with the number
    of their rows in ``_rows``) to every row of ``df``.

    Hot customers (more than ``hot_key_rows`` rows and more than
    1/``max_hot_keys`` of the table, so fewer than ``max_hot_keys`` of them)
    take a broadcast join: their rows never move. All other rows take an
    ordinary join, in which no key holds more than ``hot_key_rows`` rows; AQE
    still broadcasts that side when it is measured small."""
    key = "customer_id"
    total = per_customer.agg(F.sum("_rows").alias("_total"))
    threshold = F.greatest(F.col("_total") / F.lit(float(max_hot_keys)), F.lit(float(hot_key_rows)))
    hot = per_customer.crossJoin(F.broadcast(total)).filter(F.col("_rows") > threshold).drop("_rows", "_total")  # one row
    cold = per_customer.drop("_rows")
    # Fewer than max_hot_keys rows: each has more than total/max_hot_keys rows.
    hot_rows = df.join(F.broadcast(hot), key, "inner")
    cold_rows = df.join(F.broadcast(hot.select(key)), key, "left_anti").join(cold, key, "left")
    return hot_rows.unionByName(cold_rows)


def customer_baseline(
    df: DataFrame,
    hot_key_rows: int = HOT_KEY_ROWS,
    max_hot_keys: int = MAX_HOT_KEYS,
    repeated: bool = False,
) -> DataFrame:
    """Attach each customer's baseline to every one of their rows, over their
    whole history (earlier and later rows alike). With ``repeated``, rows of
    ``df`` that are equal in all columns count once.

    Rows are brought together by customer once; repeats are dropped and
    baselines added where the rows then are. Hot customers (as in
    ``attach_per_customer``) would fill one task each, so their rows stay
    spread out and take a broadcast join."""
    key = "customer_id"
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    total = counts.agg(F.sum("_rows").alias("_total"))
    threshold = F.greatest(F.col("_total") / F.lit(float(max_hot_keys)), F.lit(float(hot_key_rows)))
    # Fewer than max_hot_keys rows: each has more than total/max_hot_keys rows.
    hot = F.broadcast(counts.crossJoin(F.broadcast(total)).filter(F.col("_rows") > threshold).select(key))  # total: one row
    hot_rows = df.join(hot, key, "left_semi")
    cold_rows = df.join(hot, key, "left_anti").repartition(key)
    if repeated:
        hot_rows = hot_rows.distinct()
        # One sort serves both windows, where dropping repeats and joining would hold the rows several times over.
        same = Window.partitionBy(key, *[c for c in df.columns if c != key]).orderBy(key)
        once = cold_rows.withColumn("_copy", F.row_number().over(same)).filter("_copy = 1").drop("_copy")
        own = Window.partitionBy(key)
        cold = once.withColumns({name: stat.over(own) for name, stat in baseline_columns().items()})
    else:
        cold = cold_rows.join(customer_stats(cold_rows), key, "left")
    both = hot_rows.join(F.broadcast(customer_stats(hot_rows)), key).unionByName(cold)
    return both.withColumn("transaction_count", F.coalesce(F.col("transaction_count"), F.lit(0).cast("long")))


def risk_rules(
    amount: str = "amount",
    avg: str = "avg_amount",
    std: str = "std_amount",
    location: str = "location",
    hour: str = "hour",
    is_weekend: str = "is_weekend",
) -> dict[str, tuple[Column, int]]:
    """The five risk rules by name: when each fires, and its points."""
    a = F.col(amount)
    return {
        "amount_outlier": (a > F.col(avg) + F.lit(2.0) * F.col(std), OUTLIER_POINTS),
        "international": (is_international(location), INTERNATIONAL_POINTS),
        "night": (F.col(hour) < NIGHT_BEFORE_HOUR, NIGHT_POINTS),
        "large_amount": (a > F.lit(LARGE_AMOUNT), LARGE_AMOUNT_POINTS),
        "weekend": (F.col(is_weekend) == 1, WEEKEND_POINTS),
    }


def risk_score_column(**columns: str) -> Column:
    """Sum of the five rule points; a rule whose input is NULL adds 0, so the
    score is never NULL and lies in 0..100. ``columns`` as in ``risk_rules``."""
    first, *rest = [points(fires, value) for fires, value in risk_rules(**columns).values()]
    return sum(rest, first).cast("int")


def score(df: DataFrame) -> DataFrame:
    return df.withColumn("risk_score", risk_score_column())


def prepare(payments: DataFrame) -> DataFrame:
    """Raw payments to the 15-column transactions table: clean, add calendar
    features and baselines, and score."""
    t = canonicalize(with_customer_and_time(payments).select(*PAYMENT_COLUMNS))
    return score(calendar_features(customer_baseline(t, repeated=True))).select(*TRANSACTION_COLUMNS)


def customer_dimension(tx: DataFrame, seed_salt: str = "signup") -> DataFrame:
    """A placeholder customer table derived from payments: one row per
    customer, a generated name and email, and a signup date 180 to 1,095 days
    before the latest payment, drawn from a hash of the id."""
    as_of = tx.agg(F.max("transaction_date").alias("as_of"))
    days = F.lit(180) + F.floor(F.lit(916) * unit_hash(seed_salt, "customer_id")).cast("int")
    ids = tx.select("customer_id").distinct()
    return ids.crossJoin(F.broadcast(as_of)).select(  # one row
        "customer_id",
        F.concat(F.lit("Customer_"), F.col("customer_id").cast("string")).alias("customer_name"),
        F.concat(F.lit("customer"), F.col("customer_id").cast("string"), F.lit("@email.com")).alias("email"),
        F.timestamp_add("DAY", -days, F.col("as_of")).alias("signup_date"),
    )


def weighted_choice(salt: str, key: str, choices: Sequence[str], weights: Sequence[float] | None = None) -> Column:
    """The first choice whose cumulative weight exceeds a hash draw of
    ``key``; uniform when no weights are given. Independent of row order and
    partitioning."""
    if weights is None:
        weights = [1.0 / len(choices)] * len(choices)
    x = unit_hash(salt, key)
    expr = None
    cum = 0.0
    for i, (c, w) in enumerate(zip(choices, weights)):
        if i == len(choices) - 1:
            break
        cum += w
        expr = F.when(x < F.lit(cum), F.lit(c)) if expr is None else expr.when(x < F.lit(cum), F.lit(c))
    last = F.lit(choices[-1])
    return last if expr is None else expr.otherwise(last)


# Device routing weights used when a feed lacks the device type.
DEVICE_CHOICES = ["POS", "Online", "Mobile"]
DEVICE_WEIGHTS = [0.5, 0.3, 0.2]

# Stand-in alert review states and reviewers, with their weights.
ALERT_STATUSES = ["Pending", "Confirmed", "False Positive"]
ALERT_STATUS_WEIGHTS = [0.3, 0.5, 0.2]
ALERT_REVIEWERS = ["System", "Analyst_1", "Analyst_2"]


def assign_weighted(df: DataFrame, key: str = "transaction_id") -> DataFrame:
    return df.select(key, weighted_choice("device", key, DEVICE_CHOICES, DEVICE_WEIGHTS).alias("assigned"))


def build_alerts(tx: DataFrame, wide: bool = False) -> DataFrame:
    """One stand-in alert per fraud row, dated as the payment, with a status
    and reviewer drawn by fixed weights from hashes of the transaction id."""
    fraud = tx.filter(F.col("is_fraud") == 1)
    extra = {
        "alert_date": F.col("transaction_date"),
        "status": weighted_choice("status", "transaction_id", ALERT_STATUSES, ALERT_STATUS_WEIGHTS),
        "reviewed_by": weighted_choice("reviewer", "transaction_id", ALERT_REVIEWERS),
    }
    out = fraud.withColumns(extra)
    if wide:
        return out
    return out.select("transaction_id", "customer_id", "amount", "alert_date", "status", "reviewed_by")
