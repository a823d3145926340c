"""Approximate answers for tables too large to sort or count exactly.

Both sketches are mergeable partial aggregates: each task summarises its
rows, and only the small summaries are shuffled and merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.columns import flag
from cardwatch.plans import inputs

# Rank error of the quantile sketch is 1 / accuracy: 1e-4, ten times tighter
# than the 1e-3 the quantile answers promise.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch (HyperLogLog++);
# 1% keeps the answer within 5% with a wide margin.
DISTINCT_RSD = 0.01


def approx_amount_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 95th and 99th percentiles of amounts from a quantile sketch."""
    t = inputs.cleaned(spark, data_dir, "amount")
    q = F.percentile_approx("amount", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return t.agg(q.alias("q")).select(
        F.col("q")[0].alias("p50_amount"), F.col("q")[1].alias("p95_amount"), F.col("q")[2].alias("p99_amount")
    )


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct paying card holders per merchant category and over
    all payments."""
    t = inputs.cleaned(spark, data_dir, "customer_id", "merchant_category")
    est = F.approx_count_distinct("customer_id", DISTINCT_RSD).alias("approx_customers")
    per = t.groupBy("merchant_category").agg(est)
    whole = t.agg(est).select(F.lit("ALL").alias("merchant_category"), "approx_customers")
    return per.unionByName(whole).select("merchant_category", F.col("approx_customers").cast("long"))


def approx_high_amount_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag payments above a sketched 95th percentile of amount; every row
    shares the one cut-off."""
    t = inputs.cleaned(spark, data_dir, "amount")
    cut = t.agg(F.percentile_approx("amount", 0.95, QUANTILE_ACCURACY).alias("cut"))
    return t.crossJoin(F.broadcast(cut)).select(  # one row
        "transaction_id", flag(F.col("amount") > F.col("cut")).alias("is_high_amount")
    )
