"""The review queue over restarts, early reviews, reopened alerts and repeated deliveries."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F
from cardwatch.sources import changes


def _deliver(spark, folder, table, schema, rows):
    frame = spark.createDataFrame(rows, "a long, b long, d string, s string")
    names = {"fraud_alerts": ("alert_id", "transaction_id", "alert_date"), "alert_reviews": ("alert_id", "review_id", "review_date")}[table]
    full = frame.select(
        *[F.col(x).alias(n) for x, n in zip("ab", names[:2])], F.col("d").cast("timestamp_ntz").alias(names[2]), F.col("s").alias("decision")
    )
    full.select(*[full[c] if c in full.columns else F.lit(None).cast(schema[c].dataType).alias(c) for c in schema.names]).coalesce(1).write.mode(
        "append"
    ).parquet(f"{folder}/{table}")


def test_changes_write_only_their_own_rows(spark):
    path = tempfile.mkdtemp(prefix="changes-") + "/table"
    first = spark.range(1000).withColumn("v", F.lit("old"))
    changes.write_change(first, path, 0)
    for number in (1, 1, 2):  # change 1 is written twice
        changes.write_change(spark.range(number, number + 2).withColumn("v", F.lit(f"new {number}")), path, number)
    assert spark.read.parquet(f"{path}/changes/change=2").count() == 2

    def current():
        return {r.id: r.v for r in changes.read_current(spark, path, first.schema, "id").where("id < 5").collect()}

    expected = {0: "old", 1: "new 1", 2: "new 2", 3: "new 2", 4: "old"}
    assert current() == expected
    # A merge that stopped before its mark is ignored.
    first.limit(1).write.parquet(f"{path}/merged/change=2")
    assert current() == expected
    changes.merge_changes(spark, path, first.schema, "id", 2, every=3)
    assert current() == expected and spark.read.parquet(f"{path}/merged/change=2").count() == 1000
    changes.write_change(spark.range(4, 5).withColumn("v", F.lit("new 3")), path, 3)
    assert current() == expected | {4: "new 3"}
