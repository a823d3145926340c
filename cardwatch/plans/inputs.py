"""Loading the three raw tables and the cleaned and prepared forms that the
jobs share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.operators.cleaning import clean_payments
from cardwatch.operators.enrich import calendar_features, prepare
from cardwatch.schemas import PAYMENT_COLUMNS
from cardwatch.sources.tables import read_cardholders, read_fraud_alerts, read_payments


def payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_payments(spark, data_dir)


def cardholders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_cardholders(spark, data_dir)


def fraud_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_fraud_alerts(spark, data_dir)


def cleaned(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """``T`` for jobs that need no baseline or score: the transaction id with
    the named payment columns (all if none is named), and the calendar
    features where the payment time is among them."""
    t = clean_payments(read_payments(spark, data_dir), columns or PAYMENT_COLUMNS)
    return calendar_features(t) if "transaction_date" in t.columns else t


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared, scored 15-column transactions table."""
    return prepare(read_payments(spark, data_dir))
