"""Fraud reports over cleaned and prepared payments.

Each function takes DataFrames and returns a DataFrame; nothing is collected.
Reports that join names aggregate per customer first and join the (much
smaller, one-row-per-customer) result to ``cardholders``, so a customer who
makes a third of all payments never sends those rows through a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.columns import flag, micros_between, minutes_between, pct, round_half
from cardwatch.operators.sequence import rapid_rows

HIGH_RISK_ABOVE = 60
MEDIUM_RISK_ABOVE = 30


def _fraud() -> Column:
    return F.col("is_fraud") == 1


def _fraud_amount() -> Column:
    """Sum of amounts of fraud rows; 0 when a group has no fraud."""
    return F.sum(F.when(_fraud(), F.col("amount")).otherwise(F.lit(0.0)))


def _core() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("is_fraud").cast("long").alias("fraud_count"),
    ]


def _rate(fraud: str = "fraud_count", total: str = "total_transactions") -> Column:
    return round_half(pct(fraud, total)).alias("fraud_rate_pct")


def fraud_overview(tx: DataFrame) -> DataFrame:
    agg = tx.agg(
        *_core(),
        _fraud_amount().alias("fraud_amount"),
        F.avg("amount").alias("avg_transaction_amount"),
        F.avg(F.when(_fraud(), F.col("amount"))).alias("avg_fraud_amount"),
    )
    return agg.select(
        "total_transactions",
        "fraud_count",
        _rate(),
        round_half("fraud_amount").alias("fraud_amount"),
        round_half("avg_transaction_amount").alias("avg_transaction_amount"),
        round_half("avg_fraud_amount").alias("avg_fraud_amount"),
    )


def _by_dimension(tx: DataFrame, key: Column | str, name: str, extra: dict[str, Column]) -> DataFrame:
    keyed = tx.withColumn(name, key if isinstance(key, Column) else F.col(key))
    agg = keyed.groupBy(name).agg(*_core(), *[c.alias(n) for n, c in extra.items()])
    return agg.select(
        name,
        "total_transactions",
        "fraud_count",
        _rate(),
        *[round_half(n).alias(n) for n in extra],
    )


def fraud_by_merchant_category(tx: DataFrame) -> DataFrame:
    out = _by_dimension(tx, "merchant_category", "merchant_category", {"total_fraud_amount": _fraud_amount()})
    return out.orderBy(F.desc("fraud_rate_pct"), F.asc_nulls_first("merchant_category"))


def fraud_by_location(tx: DataFrame) -> DataFrame:
    out = _by_dimension(tx, "location", "location", {"avg_amount": F.avg("amount")})
    return out.orderBy(F.desc("fraud_rate_pct"), F.asc_nulls_first("location"))


def device_type_fraud_analysis(tx: DataFrame) -> DataFrame:
    out = _by_dimension(tx, "device_type", "device_type", {"avg_amount": F.avg("amount")})
    return out.orderBy(F.desc("fraud_rate_pct"), F.asc_nulls_first("device_type"))


def time_based_fraud_analysis(tx: DataFrame) -> DataFrame:
    return _by_dimension(tx, "hour", "hour", {}).orderBy("hour")


def daily_fraud_trend(tx: DataFrame) -> DataFrame:
    out = _by_dimension(
        tx, F.to_date("transaction_date"), "transaction_day", {"total_amount": F.sum("amount")}
    )
    return out.orderBy("transaction_day")


def weekend_vs_weekday_fraud(tx: DataFrame) -> DataFrame:
    day_type = F.when(F.col("is_weekend") == 1, F.lit("Weekend")).otherwise(F.lit("Weekday"))
    return _by_dimension(tx, day_type, "day_type", {"avg_amount": F.avg("amount")})


def fraud_by_hour_and_location(tx: DataFrame) -> DataFrame:
    agg = tx.groupBy("location", "hour").agg(*_core())
    return agg.select("location", "hour", "total_transactions", "fraud_count", _rate()).orderBy(
        F.asc_nulls_first("location"), "hour"
    )


def _names(cardholders: DataFrame) -> DataFrame:
    return cardholders.select("customer_id", "customer_name")


def high_risk_customers(scored: DataFrame, cardholders: DataFrame, min_frauds: int = 2) -> DataFrame:
    per_customer = scored.groupBy("customer_id").agg(
        *_core(),
        F.sum("amount").alias("total_spent"),
        _fraud_amount().alias("fraud_amount"),
        F.avg("risk_score").alias("avg_risk_score"),
    )
    kept = per_customer.filter(F.col("fraud_count") >= min_frauds)
    return (
        kept.join(_names(cardholders), "customer_id", "inner")
        .select(
            "customer_id",
            "customer_name",
            "total_transactions",
            "fraud_count",
            round_half("total_spent").alias("total_spent"),
            round_half("fraud_amount").alias("fraud_amount"),
            round_half("avg_risk_score").alias("avg_risk_score"),
        )
        .orderBy(F.desc("fraud_count"), F.desc("fraud_amount"), "customer_id")
    )


def high_value_suspicious_transactions(
    scored: DataFrame,
    cardholders: DataFrame,
    amount_over: float = 300.0,
    score_over: int = 50,
    k: int = 50,
) -> DataFrame:
    """The ``k`` highest-risk large payments of known card holders. The
    filter is selective and runs before the join; the top-k then runs as a
    partial top-k per task (TakeOrderedAndProject), never a full sort."""
    hits = scored.filter((F.col("amount") > amount_over) & (F.col("risk_score") > score_over))
    return (
        hits.join(_names(cardholders), "customer_id", "inner")
        .select(
            "transaction_id",
            "customer_id",
            "customer_name",
            "transaction_date",
            "amount",
            "merchant_category",
            "location",
            "risk_score",
            "is_fraud",
        )
        .orderBy(F.desc("risk_score"), F.desc("amount"), "transaction_id")
        .limit(k)
    )


def customer_risk_profile(
    scored: DataFrame, cardholders: DataFrame, high: int = HIGH_RISK_ABOVE, medium: int = MEDIUM_RISK_ABOVE
) -> DataFrame:
    per_customer = scored.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.avg("amount").alias("avg_transaction"),
        F.max("amount").alias("max_transaction"),
        F.sum(flag(F.col("location") == "International")).cast("long").alias("intl_transactions"),
        F.sum("is_fraud").cast("long").alias("fraud_count"),
        F.avg("risk_score").alias("avg_score"),
    )
    tier = (
        F.when(F.col("avg_score") > high, F.lit("High Risk"))
        .when(F.col("avg_score") > medium, F.lit("Medium Risk"))
        .otherwise(F.lit("Low Risk"))
    )
    return (
        per_customer.join(_names(cardholders), "customer_id", "inner")
        .select(
            "customer_id",
            "customer_name",
            "transaction_count",
            round_half("avg_transaction").alias("avg_transaction"),
            round_half("max_transaction").alias("max_transaction"),
            "intl_transactions",
            "fraud_count",
            round_half("avg_score").alias("avg_risk_score"),
            tier.alias("risk_category"),
        )
        .orderBy(F.desc("avg_risk_score"), "customer_id")
    )


def fraud_alert_status_summary(alerts: DataFrame) -> DataFrame:
    agg = alerts.groupBy("status", "reviewed_by").agg(
        F.count(F.lit(1)).alias("alert_count"),
        F.sum("amount").alias("total_amount"),
        F.count_distinct("customer_id").alias("affected_customers"),
    )
    return agg.select(
        "status",
        "alert_count",
        round_half("total_amount").alias("total_amount"),
        "reviewed_by",
        "affected_customers",
    ).orderBy(F.desc("alert_count"), F.asc_nulls_first("status"), F.asc_nulls_first("reviewed_by"))


def dataset_summary(tx: DataFrame) -> DataFrame:
    agg = tx.agg(
        *_core(),
        F.count_distinct("customer_id").alias("distinct_customers"),
        F.min("transaction_date").alias("first_transaction"),
        F.max("transaction_date").alias("last_transaction"),
    )
    return agg.select(
        "total_transactions",
        "fraud_count",
        _rate(),
        "distinct_customers",
        "first_transaction",
        "last_transaction",
    )


def fraud_category_counts(tx: DataFrame) -> DataFrame:
    return (
        tx.filter(_fraud())
        .groupBy("merchant_category")
        .agg(F.count(F.lit(1)).alias("fraud_count"))
        .orderBy(F.desc("fraud_count"), F.asc_nulls_first("merchant_category"))
    )


def rapid_transaction_detection(with_gap: DataFrame, minutes: float = 30.0) -> DataFrame:
    """Rows less than ``minutes`` after the customer's previous row, with the
    gap rounded to two places (the filter uses the exact gap)."""
    return (
        rapid_rows(with_gap, minutes)
        .select(
            "customer_id",
            "transaction_id",
            "transaction_date",
            "amount",
            "is_fraud",
            round_half("minutes_since_last").alias("minutes_since_last"),
        )
        .orderBy("customer_id", "transaction_date", "transaction_id")
    )


# ---------------------------------------------------------------- insights


def _segment_share(tx: DataFrame, segment: Column) -> DataFrame:
    """Rows, fraud and share of all fraud per segment, unrounded."""
    seg = tx.withColumn("segment", segment)
    per = seg.groupBy("segment").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("is_fraud").cast("long").alias("fraud_count")
    )
    total = tx.agg(F.sum("is_fraud").cast("long").alias("all_fraud"))
    return per.crossJoin(F.broadcast(total)).select(  # one row
        "segment",
        "rows",
        "fraud_count",
        pct("fraud_count", "rows").alias("fraud_rate_pct"),
        F.when(F.col("all_fraud") > 0, pct("fraud_count", "all_fraud")).alias("share_of_fraud_pct"),
    )


def high_value_fraud_share(tx: DataFrame, cutoff: float | None) -> DataFrame:
    """Fraud above and below an amount cut-off (the 95th percentile)."""
    high = F.col("amount") > F.lit(cutoff) if cutoff is not None else F.lit(False)
    segment = F.when(high, F.lit("high_amount")).otherwise(F.lit("other"))
    return _segment_share(tx, segment)


def rapid_fraud_share(with_gap: DataFrame, minutes: float = 10.0) -> DataFrame:
    """Fraud among rows that follow the holder's previous row within
    ``minutes`` (exact microseconds; equal times count as rapid)."""
    rapid = F.col("gap_micros") < F.lit(int(minutes * 60_000_000))
    segment = F.when(rapid, F.lit("rapid")).otherwise(F.lit("other"))
    return _segment_share(with_gap, segment)


def intl_night_risk_ratio(tx: DataFrame, night_before_hour: int = 6) -> DataFrame:
    intl_night = F.coalesce(
        (F.col("location") == "International") & (F.col("hour") < night_before_hour), F.lit(False)
    )
    agg = tx.agg(
        F.count_if(intl_night).alias("intl_night_rows"),
        F.sum(F.when(intl_night, F.col("is_fraud"))).alias("intl_night_fraud"),
        F.count_if(~intl_night).alias("other_rows"),
        F.sum(F.when(~intl_night, F.col("is_fraud"))).alias("other_fraud"),
    )
    intl_rate = pct("intl_night_fraud", "intl_night_rows")
    other_rate = pct("other_fraud", "other_rows")
    return agg.select(
        F.col("intl_night_rows").cast("long"),
        intl_rate.alias("intl_night_fraud_rate_pct"),
        F.col("other_rows").cast("long"),
        other_rate.alias("other_fraud_rate_pct"),
        F.try_divide(intl_rate, F.when(other_rate != 0, other_rate)).alias("risk_ratio"),
    )


# ----------------------------------------------------------------- alerts


def latest_alert_per_transaction(alerts: DataFrame) -> DataFrame:
    """The current review state of each alerted payment: the alert with the
    latest date, then the larger id. One aggregation keyed by transaction;
    the struct max keeps a single candidate per task before the shuffle."""
    latest = F.max(
        F.struct(
            "alert_date",
            "alert_id",
            F.col("customer_id"),
            F.col("amount"),
            F.col("status"),
            F.col("reviewed_by"),
        )
    )
    agg = alerts.groupBy("transaction_id").agg(latest.alias("a"), F.count(F.lit(1)).alias("alert_count"))
    return agg.select(
        "transaction_id",
        "a.alert_id",
        "a.customer_id",
        "a.amount",
        "a.alert_date",
        "a.status",
        "a.reviewed_by",
        "alert_count",
    )


def alert_outcome_by_category(tx: DataFrame, alerts: DataFrame) -> DataFrame:
    current = latest_alert_per_transaction(alerts).select("transaction_id", "status")
    joined = tx.select("transaction_id", "merchant_category", "is_fraud", "amount").join(
        current, "transaction_id", "inner"
    )
    return joined.groupBy("merchant_category", "status").agg(
        F.count(F.lit(1)).alias("alerted_payments"),
        F.count_if(_fraud()).cast("long").alias("fraud_labelled"),
        F.sum("amount").alias("alerted_amount"),
    )


def reviewer_confirmation_rate(alerts: DataFrame, payments: DataFrame) -> DataFrame:
    """Closed alerts per reviewer and how often the decision agrees with the
    payment's label. Repeated deliveries of a payment are identical, so the
    (id, label) pairs are de-duplicated on those two columns alone."""
    closed = alerts.filter(
        F.col("reviewed_by").isNotNull() & F.col("status").isin("Confirmed", "False Positive")
    ).select("transaction_id", "status", "reviewed_by")
    labels = (
        payments.select("transaction_id", F.col("is_fraud").alias("label"))
        .distinct()
        .withColumn("found", F.lit(True))
    )
    joined = closed.join(labels, "transaction_id", "left")
    confirmed = F.col("status") == "Confirmed"
    agreed = F.col("found") & (confirmed == (F.col("label") == 1))
    agg = joined.groupBy("reviewed_by").agg(
        F.count(F.lit(1)).alias("closed"),
        F.count_if(confirmed).cast("long").alias("confirmed"),
        F.count_if(F.col("found").isNotNull()).cast("long").alias("matched"),
        F.count_if(agreed).cast("long").alias("agreed"),
    )
    return agg.select(
        "reviewed_by",
        "closed",
        "confirmed",
        pct("confirmed", "closed").alias("confirmed_pct"),
        "matched",
        "agreed",
        pct("agreed", "matched").alias("agreement_pct"),
    )


def alert_latency_summary(alerts: DataFrame, payments: DataFrame, late_minutes: float = 1440.0) -> DataFrame:
    """Minutes from payment to alert per status; payment times are
    de-duplicated on (id, time) alone."""
    times = (
        payments.filter(F.col("transaction_date").isNotNull())
        .select("transaction_id", "transaction_date")
        .distinct()
    )
    joined = alerts.join(times, "transaction_id", "inner").withColumn(
        "latency", minutes_between("transaction_date", "alert_date")
    )
    return joined.groupBy("status").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.avg("latency").alias("avg_latency_minutes"),
        F.max("latency").alias("max_latency_minutes"),
        F.count_if(F.col("latency") > late_minutes).cast("long").alias("late_alerts"),
    )


def alerts_without_payment(alerts: DataFrame, payments: DataFrame) -> DataFrame:
    known = payments.select("transaction_id")
    return alerts.join(known, "transaction_id", "left_anti").select(
        "alert_id", "transaction_id", "customer_id", "alert_date", "status", "reviewed_by"
    )


def payments_without_cardholder(tx: DataFrame, cardholders: DataFrame) -> DataFrame:
    per_customer = tx.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("is_fraud").cast("long").alias("fraud_count"),
        F.sum("amount").alias("total_amount"),
    )
    return per_customer.join(cardholders.select("customer_id"), "customer_id", "left_anti")


def customer_velocity_profile(tx: DataFrame) -> DataFrame:
    """Per card holder: payments, active days, and the most payments in any
    one clock hour and any one calendar day. Two plain aggregations: first
    per (customer, hour), which spreads a hot customer over its hours, then
    per customer over those small rows."""
    day, hour = F.to_date("transaction_date").alias("day"), F.hour("transaction_date").alias("hour")
    per_hour = tx.groupBy("customer_id", day, hour).agg(F.count(F.lit(1)).alias("n"))
    per_day = per_hour.groupBy("customer_id", "day").agg(
        F.sum("n").alias("n_day"), F.max("n").alias("n_hour")
    )
    return per_day.groupBy("customer_id").agg(
        F.sum("n_day").cast("long").alias("transactions"),
        F.count(F.lit(1)).alias("active_days"),
        F.max("n_hour").cast("long").alias("max_payments_per_hour"),
        F.max("n_day").cast("long").alias("max_payments_per_day"),
    )


def merchant_category_drift(tx: DataFrame) -> DataFrame:
    """Weekly fraud rate per merchant category and its change from the
    category's previous week with payments. Weeks start on Monday. The lag
    runs over the (category, week) aggregate: a handful of categories times
    the weeks covered, so each window partition is small."""
    day = F.to_date("transaction_date")
    weekly = tx.groupBy("merchant_category", F.date_sub(day, F.weekday(day)).alias("week")).agg(*_core())
    rate = pct("fraud_count", "total_transactions")
    prev = F.lag(rate).over(Window.partitionBy("merchant_category").orderBy("week"))
    return weekly.select(
        "merchant_category",
        F.col("week").alias("week_start"),
        "total_transactions",
        "fraud_count",
        rate.alias("fraud_rate_pct"),
        (rate - prev).alias("rate_change_pct"),
    )


BACKLOG_BANDS = [(1, "under 1 day"), (7, "1 to 7 days"), (30, "7 to 30 days")]


def alert_backlog_age(alerts: DataFrame, pending: str = "Pending") -> DataFrame:
    """Open alerts (current state Pending) per age band, age measured from
    the alert's date to the latest alert date in the table."""
    current = latest_alert_per_transaction(alerts)
    as_of = alerts.agg(F.max("alert_date").alias("as_of"))
    open_ = current.filter(F.col("status") == pending).crossJoin(F.broadcast(as_of))  # one row
    age_days = micros_between("alert_date", "as_of") / F.lit(86_400_000_000.0)
    band = None
    for limit, label in BACKLOG_BANDS:
        band = F.when(age_days < limit, F.lit(label)) if band is None else band.when(age_days < limit, F.lit(label))
    band = band.otherwise(F.lit("30 days or more"))
    return (
        open_.withColumn("age_band", band)
        .groupBy("age_band")
        .agg(
            F.count(F.lit(1)).alias("open_alerts"),
            F.sum("amount").alias("open_amount"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )
