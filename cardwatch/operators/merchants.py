"""Reports on merchants: their fraud, card holders' visits to them, and the
places where stolen cards were used last before their first fraud."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.columns import MERCHANT_CATEGORIES, canonical, micros_between, pct
from cardwatch.operators.enrich import HOT_KEY_ROWS, attach_per_customer
from cardwatch.operators.sequence import ROWS_PER_SLICE, time_slices

DAY_MICROS = 86_400_000_000


def merchant_risk_profile(tx: DataFrame, payment_merchants: DataFrame, merchants: DataFrame) -> DataFrame:
    """Volume and fraud per merchant; payments without a merchant form the
    row of the NULL merchant. Names join after the aggregation."""
    per_merchant = (
        tx.join(payment_merchants, "transaction_id", "left")
        .groupBy("merchant_id")
        .agg(
            F.count(F.lit(1)).alias("total_transactions"),
            F.sum("is_fraud").cast("long").alias("fraud_count"),
            F.coalesce(F.sum(F.when(F.col("is_fraud") == 1, F.col("amount"))), F.lit(0.0)).alias("total_fraud_amount"),
            F.count_distinct("customer_id").alias("distinct_customers"),
        )
    )
    return (
        per_merchant.join(merchants, "merchant_id", "left")
        .select(
            "merchant_id",
            "merchant_name",
            canonical("merchant_category", MERCHANT_CATEGORIES).alias("merchant_category"),
            "total_transactions",
            "fraud_count",
            pct("fraud_count", "total_transactions").alias("fraud_rate_pct"),
            "total_fraud_amount",
            "distinct_customers",
        )
        .orderBy(F.desc("fraud_count"), "merchant_id")
    )


def first_merchant_visits(
    tx: DataFrame, payment_merchants: DataFrame, rows_per_slice: int = ROWS_PER_SLICE
) -> DataFrame:
    """Number each holder's visits to each merchant, and count the merchants
    they knew before.

    Both are running counts inside the time slices of a holder, plus what the
    earlier slices add up to. Only heavy holders have earlier slices, so the
    joined totals are few."""
    known = payment_merchants.filter(F.col("merchant_id").isNotNull())
    visits = time_slices(tx.join(known, "transaction_id"), rows_per_slice=rows_per_slice)
    order = ["transaction_date", "transaction_id"]

    place = ["customer_id", "merchant_id"]
    earlier = Window.partitionBy(*place).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    visits_before = (
        visits.groupBy(*place, "_slice")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(*place, "_slice", F.sum("_n").over(earlier).alias("_visits_before"))
        .filter("_visits_before > 0")
    )
    in_slice = F.row_number().over(Window.partitionBy(*place, "_slice").orderBy(*order))
    numbered = (
        visits.withColumn("_visit", in_slice)
        .join(visits_before, [*place, "_slice"], "left")
        .withColumn("visit_number", F.col("_visit") + F.coalesce("_visits_before", F.lit(0)))
        .withColumn("_first", F.when(F.col("visit_number") == 1, 1).otherwise(0))
    )

    earlier = Window.partitionBy("customer_id").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    known_before = (
        numbered.groupBy("customer_id", "_slice")
        .agg(F.sum("_first").alias("_n"))
        .select("customer_id", "_slice", F.sum("_n").over(earlier).alias("_known_before"))
        .filter("_known_before > 0")
    )
    running = Window.partitionBy("customer_id", "_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        numbered.withColumn("_known", F.sum("_first").over(running))
        .join(known_before, ["customer_id", "_slice"], "left")
        .select(
            "transaction_id",
            "customer_id",
            "merchant_id",
            F.col("visit_number").cast("long"),
            (F.coalesce("_known", F.lit(0)) + F.coalesce("_known_before", F.lit(0))).cast("long").alias("known_merchants"),
        )
    )


def common_point_of_purchase(
    tx: DataFrame,
    payment_merchants: DataFrame,
    merchants: DataFrame,
    within_days: int = 30,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Per merchant, the card holders who paid there before any fraud, how
    many of them had their first fraud within ``within_days`` of their last
    payment there, and how far that exceeds the share over all merchants."""
    holders = tx.groupBy("customer_id").agg(
        F.min(F.when(F.col("is_fraud") == 1, F.col("transaction_date"))).alias("first_fraud"),
        F.count(F.lit(1)).alias("_rows"),
    )
    paid = tx.join(payment_merchants.filter(F.col("merchant_id").isNotNull()), "transaction_id")
    before = attach_per_customer(paid, holders, hot_key_rows).filter(
        F.col("first_fraud").isNull() | (F.col("transaction_date") < F.col("first_fraud"))
    )
    seen = before.groupBy("merchant_id", "customer_id").agg(
        F.max("transaction_date").alias("last_paid"), F.first("first_fraud").alias("first_fraud")
    )
    hit = micros_between("last_paid", "first_fraud") <= F.lit(within_days * DAY_MICROS)
    per_merchant = seen.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("cards_seen"), F.count_if(hit).cast("long").alias("cards_hit")
    )
    overall = per_merchant.agg(F.sum("cards_hit").alias("_hit"), F.sum("cards_seen").alias("_seen"))
    expected = F.col("cards_seen") * F.col("_hit") / F.col("_seen")
    return (
        per_merchant.crossJoin(F.broadcast(overall))  # one row
        .join(merchants.select("merchant_id", "merchant_name"), "merchant_id", "left")
        .select(
            "merchant_id",
            "merchant_name",
            "cards_seen",
            "cards_hit",
            pct("cards_hit", "cards_seen").alias("hit_pct"),
            (F.col("cards_hit") - expected).alias("excess_hits"),
        )
        .orderBy(F.desc("excess_hits"), "merchant_id")
    )
