"""The review queue in order of expected loss.

Analysts can't look at every open alert on the day it is raised. A forest learns
from the alerts they decided how likely an alert is to be confirmed; times the
amount, that is the loss at stake. Only what is known of the alert, its payment
and the card holder is an input: neither the stored fraud label nor the alert's
status, which the decision itself may have changed.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.columns import epoch_micros
from cardwatch.operators.cleaning import clean_payments
from cardwatch.operators.enrich import attach_per_customer
from cardwatch.operators.known_features import KNOWN_FEATURES, holder_history, known_features
from cardwatch.operators.model import MIN_TRAIN_PARTITIONS, forest_pipeline
from cardwatch.operators.selection import rank_rows
from cardwatch.plans import inputs
from cardwatch.schemas import CLOSING_DECISIONS
from cardwatch.sources.tables import read_alert_reviews

_ALERT = ["alert_id", "transaction_id", "customer_id", "amount"]
#: The alert's own amount and how long it came after the payment; -1 without a payment.
ALERT_FEATURES = [*KNOWN_FEATURES, "alert_amount", "alert_delay_minutes"]


def with_decision(alerts: DataFrame, reviews: DataFrame) -> DataFrame:
    """Alerts with ``confirmed``: 1 or 0 by their last review, null while open."""
    last = reviews.groupBy("alert_id").agg(F.max(F.struct("review_date", "review_id", "decision")).alias("last"))
    decision = F.col("last.decision")
    confirmed = F.when(decision.isin(*CLOSING_DECISIONS), (decision == CLOSING_DECISIONS[0]).cast("int"))
    return alerts.join(last, "alert_id", "left").withColumn("confirmed", confirmed).drop("last")


def alert_features(alerts: DataFrame, payments: DataFrame) -> DataFrame:
    """``alerts`` with ``ALERT_FEATURES``; those of a missing payment are 0."""
    tx = clean_payments(payments, [c for c in payments.columns if c != "is_fraud"])
    history = holder_history(tx).withColumn("_rows", F.col("prior_payments"))
    alerted = tx.join(alerts.select("transaction_id"), "transaction_id", "left_semi")
    known = known_features(attach_per_customer(alerted, history), keep=("transaction_date",)).withColumnRenamed("amount", "paid")
    delay = (epoch_micros("alert_date") - epoch_micros("transaction_date")) / F.lit(60e6)
    features = {
        **{c: F.coalesce(F.col("paid" if c == "amount" else c), F.lit(0.0)) for c in KNOWN_FEATURES},
        "alert_amount": F.coalesce(F.col("amount"), F.lit(0.0)),
        "alert_delay_minutes": F.coalesce(delay, F.lit(-1.0)),
    }
    return alerts.join(known, "transaction_id", "left").select(
        *_ALERT, "confirmed", F.struct(*[v.alias(c) for c, v in features.items()]).alias("known")
    )


def rank_queue(alerts: DataFrame, reviews: DataFrame, payments: DataFrame) -> DataFrame:
    """Open alerts from the highest expected loss to the lowest.

    The probability is null when the decided alerts are all confirmed or all
    dismissed, or there are none; the queue then follows the alert ids."""
    rows = alert_features(with_decision(alerts, reviews), payments).checkpoint()
    waiting = rows.where("confirmed IS NULL")
    decided = rows.where("confirmed IS NOT NULL")
    outcomes = decided.agg(F.count_if(F.col("confirmed") == 1), F.count_if(F.col("confirmed") == 0)).first()
    if not all(outcomes):
        scored = waiting.select(*_ALERT, F.lit(None).cast("double").alias("confirm_probability"))
    else:
        # Classes keep their natural weights, so that probabilities match the confirmed share.
        partitions = max(MIN_TRAIN_PARTITIONS, rows.sparkSession.sparkContext.defaultParallelism)
        train = (
            decided.select("alert_id", "known.*", F.col("confirmed").cast("double").alias("label"), F.lit(1.0).alias("weight"))
            .repartition(partitions, "alert_id").sortWithinPartitions("alert_id")
        )
        forest = forest_pipeline(ALERT_FEATURES).fit(train)
        named = waiting.select("alert_id", "known.*")
        probability = vector_to_array("probability")[1].alias("confirm_probability")
        scored = waiting.select(*_ALERT).join(forest.transform(named).select("alert_id", probability), "alert_id")
    queue = scored.withColumn("expected_loss", F.col("confirm_probability") * F.col("amount")).checkpoint()
    order = F.coalesce(-F.col("expected_loss"), F.lit(float("inf")))
    return rank_rows(queue, order, "alert_id", "queue_rank").select("queue_rank", *_ALERT, "confirm_probability", "expected_loss")


def rank_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which open alerts to review first."""
    return rank_queue(inputs.fraud_alerts(spark, data_dir), read_alert_reviews(spark, data_dir), inputs.payments(spark, data_dir))
