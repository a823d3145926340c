"""Merging batches into the stored transactions table gives the same table
as preparing all rows at once, and merging a batch twice changes nothing."""

from __future__ import annotations

import datetime as dt
import tempfile

from cardwatch import schemas
from cardwatch.operators.enrich import prepare
from cardwatch.plans.incremental import load_transactions, merge_transactions, read_quarantine, read_transactions
from cardwatch.sources.versions import current

# Payments made up for the test.
FIRST = [
    (1, 1, "2024-01-01 09:00:00", 10.0, "Retail", "Domestic", "POS", 0),
    (2, 1, "2024-01-01 10:00:00", 30.0, " retail", "domestic", "pos", 1),
    (3, 2, "2024-01-02 03:00:00", 700.0, "Travel", "International", "Online", 1),
    (4, 3, "2024-01-06 12:00:00", None, "Grocery", "Domestic", "Mobile", 0),
]
# Later rows: new company for customers 1 and 3, a late row for customer 2,
# a repeated delivery, and rows without customer or time.
SECOND = [
    (5, 1, "2024-01-03 09:00:00", 900.0, "Online", "International", "Online", 0),
    (6, 2, "2023-12-31 23:59:59", 5.0, "Restaurant", "Domestic", "POS", 0),
    (4, 3, "2024-01-06 12:00:00", None, "Grocery", "Domestic", "Mobile", 0),
    (7, 3, "2024-01-07 12:00:00", 20.0, "GROCERY", "Domestic", "Mobile", 0),
    (8, None, "2024-01-07 13:00:00", 20.0, "Retail", "Domestic", "POS", 0),
    (9, 4, None, 20.0, "Retail", "Domestic", "POS", 0),
]


def _frame(spark, rows):
    data = [(i, c, dt.datetime.fromisoformat(t) if t else None, a, m, loc, d, f) for i, c, t, a, m, loc, d, f in rows]
    return spark.createDataFrame(data, schemas.PAYMENTS)


def test_merge_equals_full_rebuild(spark):
    path = tempfile.mkdtemp(prefix="incremental-") + "/transactions"
    first, second = _frame(spark, FIRST), _frame(spark, SECOND)
    load_transactions(spark, first, path)
    merge_transactions(spark, second, path)
    once = sorted(map(tuple, read_transactions(spark, path).collect()))
    merge_transactions(spark, second, path)
    twice = sorted(map(tuple, read_transactions(spark, path).collect()))
    full = sorted(map(tuple, prepare(first.unionByName(second)).collect()))
    assert once == full
    assert twice == full
    assert len({r[0] for r in twice}) == len(twice) == 7
    quarantine = read_quarantine(spark, path)
    assert sorted(r["transaction_id"] for r in quarantine.collect()) == [8, 9]


def test_a_batch_writes_only_its_own_customers(spark):
    path = tempfile.mkdtemp(prefix="incremental-") + "/transactions"
    many = [(100 + i, 10 + i % 50, f"2024-01-01 00:{i % 60:02}:00", float(i), "Retail", "Domestic", "POS", 0) for i in range(500)]
    load_transactions(spark, _frame(spark, FIRST + many), path)
    merge_transactions(spark, _frame(spark, [(5, 1, "2024-01-03 09:00:00", 900.0, "Online", "International", "Online", 0)]), path)
    change = spark.read.parquet(f"{current(spark, path)}/transactions/changes")
    assert sorted(r.transaction_id for r in change.collect()) == [1, 2, 5]
    assert read_transactions(spark, path).count() == 505


def test_a_repeated_batch_writes_no_rows_and_keeps_the_quarantine(spark):
    path = tempfile.mkdtemp(prefix="incremental-") + "/transactions"
    load_transactions(spark, _frame(spark, FIRST), path)
    for batch in (SECOND, SECOND, [(10, None, "2024-01-08 13:00:00", 20.0, "Retail", "Domestic", "POS", 0)]):
        merge_transactions(spark, _frame(spark, batch), path)
    changes = spark.read.parquet(f"{current(spark, path)}/transactions/changes")
    assert [r.change for r in changes.select("change").distinct().collect()] == [0]
    assert sorted(r.transaction_id for r in read_quarantine(spark, path).collect()) == [8, 9, 10]
