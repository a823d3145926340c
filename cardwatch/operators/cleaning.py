"""Load-time cleaning of the payment feed.

The feed repeats some deliveries, leaves some keys empty and spells category
values loosely. Every report works on the same cleaned set ``T``: one row per
``transaction_id`` among rows that carry both a customer and a time, with the
three category columns mapped to their canonical spelling.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.columns import CATEGORY_DOMAINS, canonical
from cardwatch.schemas import PAYMENT_COLUMNS


def dedupe_payments(payments: DataFrame, columns: Iterable[str] = PAYMENT_COLUMNS) -> DataFrame:
    """One row per ``transaction_id``, with that id and ``columns``.

    Repeated deliveries are identical in every column, so the distinct rows of
    the id with any other columns are exactly one per id. Naming only the
    columns a job needs keeps the others out of the scan and the shuffle.
    ``distinct`` runs as a hash aggregate that drops copies before the shuffle,
    whereas keeping the first row per id would sort."""
    return payments.select(*dict.fromkeys(["transaction_id", *columns])).distinct()


def with_customer_and_time(payments: DataFrame) -> DataFrame:
    """Rows that carry both a customer and a time, repeats included."""
    return payments.filter(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())


def usable(payments: DataFrame, columns: Iterable[str] = PAYMENT_COLUMNS) -> DataFrame:
    """Rows that carry both a customer and a time, each transaction once.
    The null filter runs first so that it reaches the Parquet scan."""
    return dedupe_payments(with_customer_and_time(payments), columns)


def rejected(payments: DataFrame) -> DataFrame:
    """Rows that cannot be used, each transaction once, with the reason."""
    bad = payments.filter(F.col("customer_id").isNull() | F.col("transaction_date").isNull())
    return dedupe_payments(bad).withColumn(
        "reason",
        F.when(F.col("customer_id").isNull(), F.lit("missing customer_id")).otherwise(
            F.lit("missing transaction_date")
        ),
    )


def canonicalize(df: DataFrame) -> DataFrame:
    """Map merchant_category, location and device_type, where present, to
    their canonical spelling; unknown text becomes NULL."""
    present = {name: values for name, values in CATEGORY_DOMAINS.items() if name in df.columns}
    return df.withColumns({name: canonical(name, values) for name, values in present.items()}) if present else df


def clean_payments(payments: DataFrame, columns: Iterable[str] = PAYMENT_COLUMNS) -> DataFrame:
    """``T``: usable rows, deduplicated, with canonical categories."""
    return canonicalize(usable(payments, columns))


def text_mapping_profile(payments: DataFrame) -> DataFrame:
    """For each category column, every distinct raw value (NULL included),
    the canonical value it maps to and how many payments carry it.

    The three columns are stacked into one narrow (column, value) stream and
    counted in a single aggregation, with partial counts before the shuffle."""
    distinct = dedupe_payments(payments, CATEGORY_DOMAINS)
    stacked = distinct.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("column_name"), F.col(name).alias("raw_value"))
                    for name in CATEGORY_DOMAINS
                ]
            )
        ).alias("kv")
    ).select("kv.column_name", "kv.raw_value")
    counts = stacked.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("row_count"))
    canon = None
    for name, values in CATEGORY_DOMAINS.items():
        branch = F.col("column_name") == F.lit(name)
        mapped = canonical("raw_value", values)
        canon = F.when(branch, mapped) if canon is None else canon.when(branch, mapped)
    return counts.select(
        "column_name", "raw_value", canon.alias("canonical_value"), F.col("row_count").cast("long")
    )


def category_value_counts(tx: DataFrame) -> DataFrame:
    """Frequencies of each cleaned category value over ``T``, with its share."""
    stacked = tx.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(name).alias("column_name"), F.col(name).alias("value")) for name in CATEGORY_DOMAINS]
            )
        ).alias("kv")
    ).select("kv.column_name", "kv.value")
    counts = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))
    total = tx.agg(F.count(F.lit(1)).alias("total"))
    return (
        counts.crossJoin(F.broadcast(total))  # one row
        .select(
            "column_name",
            "value",
            F.col("row_count").cast("long"),
            (F.col("row_count") * F.lit(100.0) / F.col("total")).alias("share_pct"),
        )
        .orderBy("column_name", F.desc("row_count"), F.asc_nulls_first("value"))
    )
