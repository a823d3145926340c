"""Keep the transactions table current by merging batches of payments.

A batch changes the baseline of its customers, and with it the scores of all
their payments. Those rows, and no others, are written as a change; changes are
merged from time to time (``cardwatch.sources.changes``). The result equals a
full rebuild, merging the same batch twice changes nothing, and a merge that
stops half-way leaves the table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cardwatch import schemas
from cardwatch.operators import cleaning, enrich
from cardwatch.sources import changes
from cardwatch.sources.versions import current, publish
from cardwatch.sources.workspace import computed_once

REJECTED = T.StructType([*schemas.PAYMENTS.fields, T.StructField("reason", T.StringType())])
_KEY = "transaction_id"


def _prepared(rows: DataFrame) -> DataFrame:
    t = enrich.calendar_features(rows)
    return enrich.score(enrich.customer_baseline(t)).select(*schemas.TRANSACTION_COLUMNS)


def load_transactions(spark: SparkSession, payments: DataFrame, path: str) -> None:
    """First load: replace the whole table, and its quarantine, with the prepared ``payments``."""

    def write(folder: str) -> None:
        changes.create(_prepared(cleaning.clean_payments(payments)), f"{folder}/transactions")
        changes.create(cleaning.rejected(payments), f"{folder}/quarantine")

    publish(spark, path, write)


def merge_transactions(spark: SparkSession, batch: DataFrame, path: str) -> None:
    """Merge a batch of raw payments into the loaded table by transaction id,
    recomputing baselines and scores of the customers in it."""
    folder = current(spark, path)
    quarantine, table = f"{folder}/quarantine", f"{folder}/transactions"
    number = max(changes.last_change(spark, table), changes.last_change(spark, quarantine)) + 1
    changes.write_change(cleaning.rejected(batch), quarantine, number)
    # A payment that is in the table already changes nothing.
    stored = changes.read_current(spark, table, schemas.TRANSACTIONS, _KEY).select(_KEY)
    delivered = cleaning.clean_payments(batch).select(*schemas.PAYMENT_COLUMNS)
    new = computed_once(delivered.join(stored, _KEY, "left_anti").select(*schemas.PAYMENT_COLUMNS))
    known = changes.read_current(spark, table, schemas.TRANSACTIONS, _KEY, only=new.select("customer_id").distinct())
    changes.write_change(_prepared(known.select(*schemas.PAYMENT_COLUMNS).unionByName(new)), table, number)
    changes.merge_changes(spark, table, schemas.TRANSACTIONS, _KEY, number)


def read_transactions(spark: SparkSession, path: str) -> DataFrame:
    return changes.read_current(spark, f"{current(spark, path)}/transactions", schemas.TRANSACTIONS, _KEY)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Rows that could not be used, each transaction once."""
    return changes.read_current(spark, f"{current(spark, path)}/quarantine", REJECTED, _KEY)
