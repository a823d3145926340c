"""Check the delivered tables against each other."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.schemas import CLOSING_DECISIONS

CHECKS = [
    ("payments", "unusable"),
    ("payments", "unknown holder"),
    ("payments", "no merchant"),
    ("payment_merchants", "unknown payment"),
    ("payment_merchants", "unknown merchant"),
    ("fraud_alerts", "unknown payment"),
    ("fraud_alerts", "unlike payment"),
    ("fraud_alerts", "too early"),
    ("fraud_alerts", "wrong status"),
    ("alert_reviews", "unknown alert"),
    ("alert_reviews", "too early"),
]


def _unknown(rows: DataFrame, column: str, table: DataFrame) -> DataFrame:
    """``rows`` whose non-null ``column`` is absent from ``table``. The distinct
    values are looked up, so an id on many rows is looked up once."""
    missing = rows.select(column).where(F.col(column).isNotNull()).distinct().join(table.select(column), column, "left_anti")
    return rows.join(missing, column, "left_semi")


def failing_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, check_name, row_key) of every row that fails a check; the
    key is the transaction, alert or review id."""
    payments = tables["payments"].select("transaction_id", "customer_id", "transaction_date", "amount").distinct()
    links, alerts, reviews = (tables[t] for t in ("payment_merchants", "fraud_alerts", "alert_reviews"))
    paid = payments.select("transaction_id", F.struct("customer_id", "amount").alias("paid"), "transaction_date")
    last = reviews.groupBy("alert_id").agg(F.max_by("decision", F.struct("review_date", "review_id")).alias("decision"))
    checked = alerts.join(paid, "transaction_id", "left").join(last, "alert_id", "left")
    reviewed = reviews.join(alerts.select("alert_id", "alert_date"), "alert_id", "left")
    says = F.when(F.col("decision").isin(*CLOSING_DECISIONS), F.col("decision")).otherwise("Pending")
    failed = {
        ("payments", "unusable"): payments.where("customer_id IS NULL OR transaction_date IS NULL"),
        ("payments", "unknown holder"): _unknown(payments, "customer_id", tables["cardholders"]),
        ("payments", "no merchant"): payments.join(links.where("merchant_id IS NOT NULL"), "transaction_id", "left_anti"),
        ("payment_merchants", "unknown payment"): links.join(payments, "transaction_id", "left_anti"),
        ("payment_merchants", "unknown merchant"): _unknown(links, "merchant_id", tables["merchants"]),
        ("fraud_alerts", "unknown payment"): checked.where("paid IS NULL"),
        ("fraud_alerts", "unlike payment"): checked.where(F.col("paid").isNotNull() & ~F.struct("customer_id", "amount").eqNullSafe(F.col("paid"))),
        ("fraud_alerts", "too early"): checked.where("alert_date < transaction_date"),
        ("fraud_alerts", "wrong status"): checked.where(F.col("status") != says),
        ("alert_reviews", "unknown alert"): reviewed.where("alert_id IS NOT NULL AND alert_date IS NULL"),
        ("alert_reviews", "too early"): reviewed.where("review_date < alert_date"),
    }
    keys = {"fraud_alerts": "alert_id", "alert_reviews": "review_id"}
    return reduce(DataFrame.unionByName, [
        rows.select(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"), F.col(keys.get(table, "transaction_id")).alias("row_key"))
        for (table, check), rows in failed.items()
    ])


def audit_summary(tables: dict[str, DataFrame], failing: DataFrame) -> DataFrame:
    """Rows checked and failed per check, also where none failed."""
    sizes = {t: tables[t].count() for t in ("payment_merchants", "fraud_alerts", "alert_reviews")}
    sizes["payments"] = tables["payments"].select("transaction_id").distinct().count()
    failed = {(r[0], r[1]): r[2] for r in failing.groupBy("table_name", "check_name").count().collect()}
    rows = [(table, check, sizes[table], failed.get((table, check), 0)) for table, check in CHECKS]
    return failing.sparkSession.createDataFrame(rows, "table_name string, check_name string, checked bigint, failed bigint")
