"""Runner isolation, sketch error bounds, partitioned and CSV round trips,
and stream restarts."""

from __future__ import annotations

import glob
import math
import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from cardwatch.plans import approximate, inputs, preparation, reports, runner
from cardwatch.plans.reports import RAPID_TRANSACTION_DETECTION_SQL
from cardwatch.sources import sinks
from cardwatch.sources.views import run_sql
from tests.conftest import assert_matches_sql, duck_rows


def test_runner_isolates_failures(spark, sf0001):
    def broken(tables):
        return tables.transactions.select(F.raise_error(F.lit("made-up failure for the test")))

    jobs = dict(runner.REPORTS)
    jobs["fraud_overview"] = broken
    summary, results = runner.run_reports(spark, sf0001, jobs)
    rows = {r["report_name"]: r for r in summary.collect()}
    assert len(rows) == 12
    assert rows["fraud_overview"]["status"] == "failed" and rows["fraud_overview"]["error"]
    assert rows["fraud_overview"]["row_count"] is None
    assert rows["fraud_by_merchant_category"]["status"] == "ok"
    assert rows["fraud_by_merchant_category"]["row_count"] == results["fraud_by_merchant_category"].count()
    assert "fraud_overview" not in results


def test_runner_row_counts(spark, sf0001):
    summary, results = runner.run_reports(spark, sf0001)
    rows = {r["report_name"]: r for r in summary.collect()}
    assert all(r["status"] == "ok" for r in rows.values())
    for name in runner.REPORTS:
        direct = getattr(reports, name)(spark, sf0001)
        assert rows[name]["row_count"] == direct.count()
        assert_matches_sql(results[name], sf0001, getattr(reports, name.upper() + "_SQL"))


def test_approx_quantile_rank_error(spark, sf001):
    _, rows = duck_rows(
        sf001,
        "SELECT amount FROM (SELECT DISTINCT * FROM payments WHERE customer_id IS NOT NULL "
        "AND transaction_date IS NOT NULL) WHERE amount IS NOT NULL ORDER BY amount",
    )
    xs = [r[0] for r in rows]
    n = len(xs)
    got = approximate.approx_amount_quantile(spark, sf001).first()
    for p, v in zip((0.5, 0.95, 0.99), got):
        a = max(1, math.floor((p - 0.001) * n))
        b = min(n, math.ceil((p + 0.001) * n))
        assert xs[a - 1] <= v <= xs[b - 1]


def test_approx_distinct_within_five_percent(spark, sf001):
    exact = dict(
        duck_rows(
            sf001,
            """WITH t AS (SELECT DISTINCT transaction_id, customer_id,
              CASE lower(trim(merchant_category)) WHEN 'retail' THEN 'Retail' WHEN 'online' THEN 'Online'
                WHEN 'restaurant' THEN 'Restaurant' WHEN 'gas station' THEN 'Gas Station'
                WHEN 'travel' THEN 'Travel' WHEN 'grocery' THEN 'Grocery' END AS m
              FROM payments WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL)
            SELECT m, count(DISTINCT customer_id) FROM t GROUP BY m
            UNION ALL SELECT 'ALL', count(DISTINCT customer_id) FROM t""",
        )[1]
    )
    got = {r["merchant_category"]: r["approx_customers"] for r in approximate.approx_distinct_customers(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_approx_high_amount_flag_one_cutoff(spark, sf001):
    flags = approximate.approx_high_amount_flag(spark, sf001)
    t = inputs.cleaned(spark, sf001).select("transaction_id", "amount")
    j = flags.join(t, "transaction_id")
    lowest_flagged = j.filter("is_high_amount = 1").agg(F.min("amount")).first()[0]
    highest_unflagged = j.filter("is_high_amount = 0").agg(F.max("amount")).first()[0]
    assert highest_unflagged < lowest_flagged
    vals = sorted(r["amount"] for r in t.filter("amount IS NOT NULL").collect())
    n = len(vals)
    a, b = max(1, math.floor(0.949 * n)), min(n, math.ceil(0.951 * n))
    assert vals[a - 1] <= highest_unflagged or lowest_flagged <= vals[b - 1]
    assert j.filter("amount > {} AND is_high_amount = 0".format(vals[b - 1])).count() == 0
    assert j.filter("amount < {} AND is_high_amount = 1".format(vals[a - 1])).count() == 0


def test_partitioned_table_prunes_days(spark, sf001):
    out = preparation.write_partitioned_transactions(spark, sf001)
    week = out.filter(F.col("transaction_day").between("2025-04-01", "2025-04-07"))
    plan = week._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "transaction_day" in plan
    expect = inputs.transactions(spark, sf001).filter(
        F.to_date("transaction_date").between("2025-04-01", "2025-04-07")
    )
    assert week.count() == expect.count()
    assert week.select("transaction_id").exceptAll(expect.select("transaction_id")).count() == 0


def test_csv_round_trip_keeps_text_and_microseconds(spark):
    # Made-up text with separators, quotes and accents, for the test only.
    rows = [(1, "a, \"quoted\" value", "Ørvi Östberg", "2025-03-03 10:00:00.123456"), (2, None, "", None)]
    df = spark.createDataFrame(rows, "id long, a string, b string, ts string").withColumn(
        "ts", F.col("ts").cast("timestamp_ntz")
    )
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    sinks.export_csv(df, path)
    back = sinks.read_csv(spark, path, df.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def _split_feed(src: str, dest: str, parts: int) -> list[str]:
    table = pq.read_table(src)
    size = math.ceil(table.num_rows / parts)
    names = []
    for i in range(parts):
        name = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), name)
        names.append(name)
    return names


def test_run_sql_over_views(spark, sf0001):
    by_sql = run_sql(
        spark,
        sf0001,
        "SELECT merchant_category, count(*) AS n, sum(is_fraud) AS f FROM transactions GROUP BY merchant_category",
    )
    by_df = reports.fraud_by_merchant_category(spark, sf0001)
    got = {r["merchant_category"]: (r["n"], r["f"]) for r in by_sql.collect()}
    want = {r["merchant_category"]: (r["total_transactions"], r["fraud_count"]) for r in by_df.collect()}
    assert got == want


def test_a_csv_export_has_no_file_that_one_task_cannot_read(spark, monkeypatch):
    monkeypatch.setattr(sinks, "ROWS_PER_CSV_FILE", 10)
    path = tempfile.mkdtemp(prefix="csv-") + "/numbers"
    sinks.export_csv(spark.range(95).coalesce(1), path)
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 10
    assert sinks.read_csv(spark, path, "id bigint").count() == 95
