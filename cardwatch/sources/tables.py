"""Readers for the raw tables, always with a declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cardwatch import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir``: ``<name>.parquet`` if
    present (file or folder), else a folder called ``name``."""
    base = data_dir.rstrip("/")
    candidate = f"{base}/{name}.parquet"
    if "://" in base or os.path.exists(candidate):
        return candidate
    return f"{base}/{name}"


def read_table(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payments", schemas.PAYMENTS)


def read_cardholders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cardholders", schemas.CARDHOLDERS)


def read_fraud_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fraud_alerts", schemas.FRAUD_ALERTS)


def read_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "merchants", schemas.MERCHANTS)


def read_payment_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payment_merchants", schemas.PAYMENT_MERCHANTS)


def read_alert_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "alert_reviews", schemas.ALERT_REVIEWS)
