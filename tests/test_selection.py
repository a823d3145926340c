"""Exact order cuts and ranks, checked against a brute-force sort, with
thresholds low enough that the histogram refinement path runs."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from cardwatch.functions.columns import HASH_BITS, unit_hash_bits
from cardwatch.operators import enrich, features, labels
from cardwatch.operators import selection as S
from cardwatch.plans import inputs


@pytest.fixture(scope="module")
def table(spark):
    rng = random.Random(7)
    rows = []
    for i in range(1, 5001):
        if i % 3 == 0:
            v = 42.0  # one value held by a third of the rows
        elif i % 97 == 0:
            v = None
        else:
            v = round(rng.expovariate(1 / 50), 2)
        rows.append((i, v))
    return spark.createDataFrame(rows, "id long, v double").repartition(7)


def brute(table, desc=False):
    rows = [(r["v"], r["id"]) for r in table.collect() if r["v"] is not None]
    return sorted(rows, key=lambda x: ((-x[0] if desc else x[0]), x[1]))


def test_kth_rows_many_ranks_share_passes(table):
    order = brute(table)
    ks = [1, 2, 1666, 1667, 2500, 4947, 4948]
    count, got = S.kth_rows(table, "v", "id", ks, max_ranked_rows=50, buckets=16)
    assert got == {k: order[k - 1] for k in ks}


@pytest.mark.parametrize("k", [1, 17, 1666, 1667, 2500, 4948])
def test_kth_rows_refined(table, k):
    order = brute(table)
    count, got = S.kth_rows(table, "v", "id", [k], max_ranked_rows=50, buckets=16)
    assert count == len(order)
    assert got[k] == order[k - 1]


def test_kth_rows_every_rank(spark):
    rng = random.Random(3)
    rows = [(i, 10.0 if i % 5 else round(rng.uniform(-20, 40), 1)) for i in range(1, 301)]
    rows += [(1000 + i, -0.0 if i % 2 else 0.0) for i in range(60)]
    frame = spark.createDataFrame(rows, "id long, v double").repartition(3)
    order = sorted((v, i) for i, v in rows)
    count, got = S.kth_rows(frame, "v", "id", range(1, len(rows) + 1), max_ranked_rows=40, buckets=5)
    assert got == {k: order[k - 1] for k in range(1, count + 1)} and count == len(rows)


def test_kth_rows_frequent_values_beside_rare_ones(spark):
    # Almost every row holds one of two neighbouring prices; the rare ones lie between and around them.
    rows = [(i, 9.99 if i % 2 else 10.01) for i in range(1, 4001)]
    rows += [(5000, 10.0), (5001, 9.98), (5002, 10.02), (5003, 1e9), (5004, -1e9)]
    frame = spark.createDataFrame(rows, "id long, v double").repartition(5)
    order = sorted((v, i) for i, v in rows)
    ks = [1, 2, 3, 2002, 2003, 2004, 4003, 4004, 4005]
    assert S.kth_rows(frame, "v", "id", ks, max_ranked_rows=10, buckets=4)[1] == {k: order[k - 1] for k in ks}


def test_percentiles_of_a_large_table_with_one_common_price(spark):
    # 3 million rows, 60% of them at one price, with the limits used in production.
    frame = spark.range(3_000_000).selectExpr(
        "id AS transaction_id", "CASE WHEN id % 10 < 6 THEN 20.0D ELSE (id % 10 - 6) * 10 + id / 1e6 END AS amount"
    )
    # 600,000 rows lie below 20, then come 1.8 million at 20, so the median is 20.
    assert S.exact_percentiles(frame, "amount", [0.5], tie="transaction_id") == [20.0]


def test_first_rows_condition_matches_sort(table):
    order = brute(table, desc=True)
    cond = S.first_rows_condition(table, -F.col("v"), "id", 1800, max_ranked_rows=64)
    picked = sorted(r["id"] for r in table.filter(cond).collect())
    assert picked == sorted(i for _, i in order[:1800])
    assert table.filter(cond.isNull()).count() == 0


def test_exact_percentiles(table, spark):
    vals = sorted(r["v"] for r in table.collect() if r["v"] is not None)
    expect = []
    for p in (0.5, 0.95, 0.99):
        h = p * (len(vals) - 1)
        lo, hi = math.floor(h), math.ceil(h)
        expect.append(vals[lo] + (h - lo) * (vals[hi] - vals[lo]))
    assert S.exact_percentiles(table, "v", [0.5, 0.95, 0.99], tie="id") == pytest.approx(expect)
    refined = S.exact_percentiles(table, "v", [0.5, 0.95, 0.99], tie="id", max_ranked_rows=40)
    assert refined == pytest.approx(expect)
    empty = table.filter("v < 0")
    assert S.exact_percentiles(empty, "v", [0.5], tie="id") == [None]


def test_rank_rows_bucketed(table):
    top = table.filter(F.col("v").isNotNull())
    ranked = S.rank_rows(top, -F.col("v"), "id", "r", max_ranked_rows=200)
    got = sorted((r["r"], r["id"]) for r in ranked.collect())
    order = brute(table, desc=True)
    assert got == [(i + 1, idv) for i, (_, idv) in enumerate(order)]


def test_rank_rows_splits_a_repeated_value(table):
    # 1,666 rows share the value 42.0; with at most 300 rows per ranking task
    # that range is ranked by id in several tasks.
    top = table.filter(F.col("v").isNotNull())
    ranked = S.rank_rows(top, F.col("v"), "id", "r", max_ranked_rows=300)
    got = sorted((r["r"], r["id"]) for r in ranked.collect())
    order = brute(table)
    assert got == [(i + 1, idv) for i, (_, idv) in enumerate(order)]


def test_draws_do_not_depend_on_partitioning(spark, sf0001):
    t = inputs.cleaned(spark, sf0001)
    shapes = [t.coalesce(1), t.repartition(7, "customer_id"), t.orderBy(F.desc("transaction_id")).repartition(3)]

    def ids(df):
        return sorted(r["transaction_id"] for r in df.collect())

    samples = [ids(labels.exact_sample(s)) for s in shapes]
    assert samples[0] == samples[1] == samples[2] and len(samples[0]) == t.count() // 100
    splits = [ids(features.stratified_split(s).filter("split = 'test'")) for s in shapes]
    assert splits[0] == splits[1] == splits[2]
    routed = [sorted(map(tuple, enrich.assign_weighted(s).collect())) for s in shapes]
    assert routed[0] == routed[1] == routed[2]


def test_hash_draws_are_cut_without_quantiles(table, monkeypatch):
    draws = table.select("id", unit_hash_bits("x", "id").alias("v"))
    order = brute(draws)
    monkeypatch.setattr(S, "_edges", lambda *_: pytest.fail("a pass over all rows for quantiles"))
    ks = [1, 2500, 5000]
    _, got = S.kth_rows(draws, "v", "id", ks, max_ranked_rows=50, even=2**HASH_BITS)
    assert got == {k: order[k - 1] for k in ks}
    first = S.first_rows_condition(draws, unit_hash_bits("x", "id"), "id", 2500, 50, even=2**HASH_BITS, stored="v")
    assert {r["id"] for r in table.where(first).collect()} == {i for _, i in order[:2500]}
