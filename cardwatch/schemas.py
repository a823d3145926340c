"""Declared schemas of the input tables and of the tables the jobs write.

Reading with a declared schema means a feed whose types drift fails at load
time instead of producing quietly wrong reports.
"""

from __future__ import annotations

from pyspark.sql import types as T

PAYMENTS = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("transaction_date", T.TimestampNTZType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("merchant_category", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("is_fraud", T.IntegerType()),
    ]
)

CARDHOLDERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("signup_date", T.TimestampNTZType()),
    ]
)

FRAUD_ALERTS = T.StructType(
    [
        T.StructField("alert_id", T.LongType()),
        T.StructField("transaction_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("alert_date", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("reviewed_by", T.StringType()),
    ]
)

MERCHANTS = T.StructType(
    [
        T.StructField("merchant_id", T.LongType()),
        T.StructField("merchant_name", T.StringType()),
        T.StructField("merchant_category", T.StringType()),
    ]
)

PAYMENT_MERCHANTS = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("merchant_id", T.LongType()),
    ]
)

ALERT_REVIEWS = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("alert_id", T.LongType()),
        T.StructField("review_date", T.TimestampNTZType()),
        T.StructField("decision", T.StringType()),
        T.StructField("reviewed_by", T.StringType()),
    ]
)

# Decisions that close an alert; any other leaves it open.
CLOSING_DECISIONS = ("Confirmed", "False Positive")

PAYMENT_COLUMNS = [f.name for f in PAYMENTS.fields]

# Column order of the prepared transactions table.
TRANSACTION_COLUMNS = [
    "transaction_id",
    "customer_id",
    "transaction_date",
    "amount",
    "merchant_category",
    "location",
    "device_type",
    "hour",
    "day_of_week",
    "is_weekend",
    "avg_amount",
    "std_amount",
    "transaction_count",
    "is_fraud",
    "risk_score",
]

TRANSACTIONS = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("transaction_date", T.TimestampNTZType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("merchant_category", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("is_weekend", T.IntegerType()),
        T.StructField("avg_amount", T.DoubleType()),
        T.StructField("std_amount", T.DoubleType()),
        T.StructField("transaction_count", T.LongType()),
        T.StructField("is_fraud", T.IntegerType()),
        T.StructField("risk_score", T.IntegerType()),
    ]
)

# The fifteen model features, in the order the model sees them.
FEATURE_COLUMNS = [
    "amount",
    "hour",
    "day_of_week",
    "is_weekend",
    "is_night",
    "is_business_hours",
    "merchant_category_encoded",
    "location_encoded",
    "device_type_encoded",
    "avg_amount",
    "std_amount",
    "transaction_count",
    "amount_zscore",
    "is_high_amount",
    "risk_score",
]
