"""Stored versions survive stopped writes; the risk tables are published as one."""

from __future__ import annotations

import tempfile

import pytest

from cardwatch import schemas
from cardwatch.operators import enrich
from cardwatch.plans import inputs, preparation
from cardwatch.sources import sinks, versions
from cardwatch.sources.workspace import output_path


def test_a_stopped_write_leaves_the_old_table(spark):
    path = tempfile.mkdtemp(prefix="versions-") + "/table"
    with pytest.raises(FileNotFoundError):
        sinks.read_table(spark, path)
    sinks.write_table(spark.range(5), path)
    old = sinks.read_table(spark, path)

    def stopped(folder):
        spark.range(9).write.parquet(folder)
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        versions.publish(spark, path, stopped)
    assert sinks.read_table(spark, path).count() == 5
    sinks.write_table(sinks.read_table(spark, path).where("id < 3"), path)  # a table may be rewritten from itself
    assert sinks.read_table(spark, path).count() == 3
    assert old.count() == 5
    assert spark.read.parquet(versions.current(spark, path, version=0)).count() == 5


def test_a_number_taken_by_another_writer_is_skipped(spark):
    path = tempfile.mkdtemp(prefix="versions-") + "/table"
    sinks.write_table(spark.range(1), path)
    spark.createDataFrame([], "folder string").write.parquet(f"{path}/pointers/version=1")  # stopped before it named a folder
    sinks.write_table(spark.range(2), path)
    assert sinks.read_table(spark, path).count() == 2


def test_risk_tables_and_their_exports_are_equal(spark, sf0001):
    preparation.build_risk_tables(spark, sf0001)
    folder = versions.current(spark, output_path(spark, sf0001, "risk_tables"))
    tx = inputs.transactions(spark, sf0001)
    wide = enrich.build_alerts(tx, wide=True)
    tables = {"transactions": schemas.TRANSACTIONS, "customers": schemas.CARDHOLDERS, "fraud_alerts": wide.schema}
    for name, schema in tables.items():
        stored = spark.read.parquet(f"{folder}/{name}")
        csv = sinks.read_csv(spark, f"{folder}/csv/{name}", schema)
        columns = stored.columns
        assert csv.select(columns).exceptAll(stored).isEmpty() and stored.exceptAll(csv.select(columns)).isEmpty()
    alerts = spark.read.parquet(f"{folder}/fraud_alerts")
    assert alerts.exceptAll(preparation.build_alerts(spark, sf0001)).isEmpty()
    assert sinks.read_csv(spark, f"{folder}/csv/fraud_alerts").columns == [*schemas.TRANSACTION_COLUMNS, "alert_date", "status", "reviewed_by"]
