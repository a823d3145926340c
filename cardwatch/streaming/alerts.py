"""The review queue, kept current from the alert and the review stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.schemas import CLOSING_DECISIONS
from cardwatch.sources import changes

QUEUE = T.StructType(
    [
        T.StructField("alert_id", T.LongType()),
        T.StructField("transaction_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("alert_date", T.TimestampNTZType()),
        T.StructField("reviews", T.LongType()),
        T.StructField("last_review_date", T.TimestampNTZType()),
    ]
)
_STORED = T.StructType([*QUEUE.fields, T.StructField("waiting", T.BooleanType())])
_ALERT = ("transaction_id", "customer_id", "amount", "alert_date")
_REVIEW = ("review_date", "review_id", "decision")


def _event(alert: Column, review: Column) -> list[Column]:
    return [F.col("alert_id"), alert.alias("alert"), review.alias("review")]


def alert_states(alerts: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per alert id with what is known of it so far.

    Both streams become one, grouped by alert, so either side may come first.
    An alert's state is its own columns, the ids of its reviews and the last of
    these; all of them stay the same when a row is delivered again."""
    no_alert = F.lit(None).cast(T.StructType([QUEUE[c] for c in _ALERT]))
    no_review = F.lit(None).cast("struct<review_date: timestamp_ntz, review_id: bigint, decision: string>")
    events = alerts.select(*_event(F.struct(*_ALERT), no_review)).unionByName(reviews.select(*_event(no_alert, F.struct(*_REVIEW))))
    state = events.groupBy("alert_id").agg(
        F.max("alert").alias("alert"), F.max("review").alias("last"), F.collect_set("review.review_id").alias("ids")
    )
    decided = F.coalesce(F.col("last.decision").isin(*CLOSING_DECISIONS), F.lit(False))
    return state.select(
        "alert_id", *[F.col(f"alert.{c}").alias(c) for c in _ALERT], F.size("ids").cast("long").alias("reviews"),
        F.col("last.review_date").alias("last_review_date"), (F.col("alert").isNotNull() & ~decided).alias("waiting"),
    )


def open_alerts(alerts: DataFrame, reviews: DataFrame, path: str, checkpoint: str, merge_every: int = changes.MERGE_EVERY) -> None:
    """Keep the queue at ``path`` current. A batch writes only the alerts it
    changes; decided ones stay as rows that no longer wait, so that a reopened
    alert comes back. A replayed batch writes the same change again."""

    def update(batch: DataFrame, number: int) -> None:
        changes.write_change(batch, path, number)
        changes.merge_changes(batch.sparkSession, path, _STORED, "alert_id", number, merge_every)

    (
        alert_states(alerts, reviews)
        .writeStream.outputMode("update")
        .foreachBatch(update)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def read_open_alerts(spark: SparkSession, path: str) -> DataFrame:
    return changes.read_current(spark, path, _STORED, "alert_id").where("waiting").drop("waiting")
