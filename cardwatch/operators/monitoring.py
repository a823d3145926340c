"""How well the monitoring works: the fraud that alerts catch, the reviews of
alerts, and what each risk rule contributes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.columns import flag, micros_between, pct
from cardwatch.operators.enrich import risk_rules
from cardwatch.operators.selection import exact_percentiles

CONFIRMED, FALSE_POSITIVE, OPEN = "Confirmed", "False Positive", "Open"
HOUR_MICROS = 3_600_000_000.0


def week_start(ts: str) -> Column:
    """The Monday of a zone-less time's week."""
    day = F.to_date(ts)
    return F.date_sub(day, F.weekday(day))


def alert_coverage_by_week(tx: DataFrame, alerts: DataFrame) -> DataFrame:
    """Fraud caught and missed per week of the payment. An alert counts in
    that week however late it was raised, and several count once."""
    alerted = alerts.select("transaction_id").distinct().withColumn("alerted", F.lit(True))
    rows = tx.join(alerted, "transaction_id", "left")
    fraud, caught = F.col("is_fraud") == 1, F.col("alerted").isNotNull()
    weekly = rows.groupBy(week_start("transaction_date").alias("week_start")).agg(
        F.count_if(fraud).cast("long").alias("fraud_payments"),
        F.count_if(fraud & caught).cast("long").alias("alerted_fraud"),
        F.count_if(fraud & ~caught).cast("long").alias("missed_fraud"),
        F.coalesce(F.sum(F.when(fraud & ~caught, F.col("amount"))), F.lit(0.0)).alias("missed_fraud_amount"),
        F.count_if((F.col("is_fraud") == 0) & caught).cast("long").alias("alerted_legitimate"),
    )
    return weekly.withColumns(
        {
            "fraud_recall_pct": pct("alerted_fraud", "fraud_payments"),
            "alert_precision_pct": pct("alerted_fraud", F.col("alerted_fraud") + F.col("alerted_legitimate")),
        }
    ).orderBy("week_start")


def alert_time_to_close(alerts: DataFrame, reviews: DataFrame) -> DataFrame:
    """Alerts per outcome of their last review, with the hours from alert to
    that review. The joined alerts are stored once, since the medians take
    several passes over them."""
    last = F.max(F.struct("review_date", "review_id", "decision"))
    decided = reviews.groupBy("alert_id").agg(
        last.alias("last"), (F.min("decision") != F.max("decision")).alias("changed")
    )
    decision = F.col("last.decision")
    closed = alerts.select("alert_id", "alert_date").join(decided, "alert_id", "left").select(
        "alert_id",
        "changed",
        F.when(decision.isin(CONFIRMED, FALSE_POSITIVE), decision).otherwise(OPEN).alias("outcome"),
        (micros_between("alert_date", "last.review_date") / F.lit(HOUR_MICROS)).alias("hours"),
    ).checkpoint()
    median = F.lit(None).cast("double")
    for outcome in (CONFIRMED, FALSE_POSITIVE):
        # By ranks, since one group may hold most alerts.
        (middle,) = exact_percentiles(closed.filter(F.col("outcome") == outcome), "hours", [0.5], "alert_id")
        median = F.when(F.col("outcome") == outcome, F.lit(middle)).otherwise(median)
    hours = F.when(F.col("outcome") != OPEN, F.col("hours"))
    return (
        closed.groupBy("outcome")
        .agg(
            F.count(F.lit(1)).alias("alerts"),
            F.count_if("changed").cast("long").alias("changed_alerts"),
            F.avg(hours).alias("avg_hours_to_close"),
            F.max(hours).alias("max_hours_to_close"),
        )
        .select(
            "outcome",
            "alerts",
            "changed_alerts",
            "avg_hours_to_close",
            median.cast("double").alias("median_hours_to_close"),
            "max_hours_to_close",
        )
    )


def reviewer_weekly_workload(reviews: DataFrame) -> DataFrame:
    """Decisions per reviewer and week. A decision is overturned when the
    alert's next review, by anyone and at any time, decides otherwise."""
    following = F.lead("decision").over(Window.partitionBy("alert_id").orderBy("review_date", "review_id"))
    decisions = reviews.withColumn("next_decision", following).filter(
        F.col("decision").isin(CONFIRMED, FALSE_POSITIVE)
    )
    return (
        decisions.groupBy(week_start("review_date").alias("week_start"), "reviewed_by")
        .agg(
            F.count(F.lit(1)).alias("decisions"),
            F.count_distinct("alert_id").alias("alerts"),
            F.count_if(F.col("decision") == CONFIRMED).cast("long").alias("confirmed"),
            F.count_if(F.col("next_decision") != F.col("decision")).cast("long").alias("overturned"),
        )
        .orderBy("week_start", "reviewed_by")
    )


def risk_rule_effectiveness(tx: DataFrame) -> DataFrame:
    """What each risk rule catches, and what only it catches. All rules are
    counted in one aggregation, whose single row is then split into five."""
    rules = risk_rules()
    fires = {name: flag(rule) for name, (rule, _) in rules.items()}
    rows = tx.select("is_fraud", *[fired.alias(name) for name, fired in fires.items()])
    alone = sum((F.col(name) for name in fires), F.lit(0)) == 1
    counts = [F.sum("is_fraud").alias("all_fraud")]
    for name in fires:
        fired = F.col(name) == 1
        counts.append(
            F.struct(
                F.count_if(fired).cast("long").alias("fired"),
                F.coalesce(F.sum(F.when(fired, F.col("is_fraud"))), F.lit(0)).cast("long").alias("fraud_count"),
                F.count_if(fired & alone).cast("long").alias("fired_alone"),
                F.coalesce(F.sum(F.when(fired & alone, F.col("is_fraud"))), F.lit(0)).cast("long").alias("fraud_alone"),
            ).alias(name)
        )
    per_rule = F.array(
        *[F.struct(F.lit(n).alias("rule"), F.lit(value).alias("points"), F.col(n).alias("c")) for n, (_, value) in rules.items()]
    )
    return (
        rows.agg(*counts)
        .select("all_fraud", F.inline(per_rule))
        .select(
            "rule",
            "points",
            "c.fired",
            "c.fraud_count",
            pct("c.fraud_count", "c.fired").alias("fraud_rate_pct"),
            pct("c.fraud_count", "all_fraud").alias("share_of_fraud_pct"),
            "c.fired_alone",
            "c.fraud_alone",
        )
    )
