"""Model features, the exact stratified split, scaling and class weights.

Fitted statistics (category codes, the amount cut-off, scaling moments,
class counts) are small: a handful of values per feature. They are computed
by Spark aggregates, brought to the driver as scalars and applied as literal
expressions, so applying them never shuffles the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.columns import CATEGORY_DOMAINS, HASH_BITS, flag, pct, round_half, unit_hash_bits
from cardwatch.operators.selection import exact_percentiles, first_rows_condition
from cardwatch.schemas import FEATURE_COLUMNS
from cardwatch.sources.workspace import computed_once

ZSCORE_EPS = 1e-5
HIGH_AMOUNT_PERCENTILE = 0.95
TEST_SHARE_TENTHS = 3  # 30 percent of rows go to the test side


def category_codes(df: DataFrame, columns: Sequence[str] = tuple(CATEGORY_DOMAINS)) -> dict[str, list[str]]:
    """Distinct non-null values per column, sorted; their positions are the
    codes. One aggregation; each set is bounded by the canonical domain."""
    row = df.agg(*[F.sort_array(F.collect_set(c)).alias(c) for c in columns]).first()
    return {c: list(row[c] or []) for c in columns}


def encode(c: str, values: Sequence[str]) -> Column:
    expr = None
    for i, v in enumerate(values):
        expr = F.when(F.col(c) == F.lit(v), F.lit(i)) if expr is None else expr.when(F.col(c) == F.lit(v), F.lit(i))
    return (expr if expr is not None else F.lit(None)).cast("int")


def encode_categories(df: DataFrame, codes: dict[str, list[str]] | None = None) -> DataFrame:
    """Add ``<column>_encoded``: the value's position among the sorted
    distinct values (NULL for NULL or a value not in ``codes``)."""
    if codes is None:
        codes = category_codes(df)
    return df.withColumns({f"{c}_encoded": encode(c, vals) for c, vals in codes.items()})


def time_flags(df: DataFrame, hour: str = "hour") -> DataFrame:
    """``is_night`` (22:00 to 05:59) and ``is_business_hours`` (09:00 to
    17:59), which differ on purpose from the risk rule's night."""
    h = F.col(hour)
    return df.withColumns({"is_night": flag((h >= 22) | (h <= 5)), "is_business_hours": flag(h.between(9, 17))})


def amount_zscore(df: DataFrame, eps: float = ZSCORE_EPS) -> DataFrame:
    return df.withColumn(
        "amount_zscore", (F.col("amount") - F.col("avg_amount")) / (F.col("std_amount") + F.lit(eps))
    )


def high_amount_cutoff(df: DataFrame, p: float = HIGH_AMOUNT_PERCENTILE) -> float | None:
    (q,) = exact_percentiles(df, "amount", [p])
    return q


def high_amount_flag(df: DataFrame, cutoff: float | None) -> DataFrame:
    """``is_high_amount``: strictly above the cut-off; NULL amounts give 0."""
    cond = F.col("amount") > F.lit(cutoff) if cutoff is not None else F.lit(False)
    return df.withColumn("is_high_amount", flag(cond))


def model_features(tx: DataFrame, codes=None, cutoff=None, cutoff_known: bool = False) -> DataFrame:
    """Prepared transactions plus the seven derived model columns."""
    if codes is None:
        codes = category_codes(tx)
    if not cutoff_known:
        cutoff = high_amount_cutoff(tx)
    out = encode_categories(tx, codes)
    out = time_flags(out)
    out = amount_zscore(out)
    return high_amount_flag(out, cutoff)


def feature_matrix(features: DataFrame, *others: str) -> DataFrame:
    """The fifteen features as doubles, NULL filled with 0, then the label
    and any ``others`` named."""
    return features.select(
        "transaction_id",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURE_COLUMNS],
        "is_fraud",
        *others,
    )


def test_quota(class_counts: dict[int, int]) -> dict[int, int]:
    """Rows per class on the test side: ceil(0.3 N) in all; each class gets
    floor(0.3 n_c) and the remainder goes one each to the classes with the
    larger fractional part, class 1 first on a tie. Integer arithmetic, so
    no rounding error can move a row."""
    total = sum(class_counts.values())
    want = -((-TEST_SHARE_TENTHS * total) // 10)
    base = {c: (TEST_SHARE_TENTHS * n) // 10 for c, n in class_counts.items()}
    frac = {c: (TEST_SHARE_TENTHS * n) % 10 for c, n in class_counts.items()}
    rest = want - sum(base.values())
    for c in sorted(class_counts, key=lambda c: (-frac[c], -c))[:rest]:
        base[c] += 1
    return base


def test_side_condition(df: DataFrame, label: str = "is_fraud", key: str = "transaction_id", salt: str = "split") -> Column:
    """Condition true on the test side: per class, the rows with the smallest
    hash draw of the key, in exact class quotas. The cuts are found on the
    (key, label) columns and the draw alone, stored once so the count and
    rank passes do not rebuild ``df`` or hash again; the condition holds only literals, so it
    applies to any table carrying the key and label, without a join."""
    bits = unit_hash_bits(salt, key)
    keys = computed_once(df.select(key, label, bits.alias("draw")))
    counts = {int(r[label]): int(r["n"]) for r in keys.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    quota = test_quota(counts)
    cond = F.lit(False)
    for c, k in quota.items():
        members = keys.filter(F.col(label) == c)
        first = first_rows_condition(members, bits, key, k, count=counts[c], even=2**HASH_BITS, stored="draw")
        cond = cond | ((F.col(label) == c) & first)
    return cond


def split_column(cond: Column) -> Column:
    return F.when(cond, F.lit("test")).otherwise(F.lit("train"))


def stratified_split(df: DataFrame, label: str = "is_fraud", key: str = "transaction_id", salt: str = "split") -> DataFrame:
    """Add ``split`` ('test' or 'train'): an exact, repeatable 70/30 split
    that keeps each class's share, independent of partitioning."""
    return df.withColumn("split", split_column(test_side_condition(df, label, key, salt)))


def split_summary(split: DataFrame) -> DataFrame:
    agg = split.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("is_fraud").cast("long").alias("fraud_count")
    )
    return agg.select("split", "rows", "fraud_count", round_half(pct("fraud_count", "rows")).alias("fraud_rate_pct"))


def scaling_stats(train: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS) -> dict[str, tuple[float, float]]:
    """Mean and population deviation per column over the training rows; a
    zero (or undefined) deviation becomes 1. One aggregation, 2 x 15 values."""
    row = train.agg(
        *[F.avg(c).alias(f"m_{c}") for c in columns], *[F.stddev_pop(c).alias(f"s_{c}") for c in columns]
    ).first()
    out = {}
    for c in columns:
        m = row[f"m_{c}"]
        s = row[f"s_{c}"]
        out[c] = (0.0 if m is None else float(m), 1.0 if not s else float(s))
    return out


def standardize(df: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    return df.withColumns({c: (F.col(c) - F.lit(m)) / F.lit(s) for c, (m, s) in stats.items()})


def standardized_long(df: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    """One row per input row and feature: (transaction_id, split, feature,
    scaled_value)."""
    scaled = standardize(df, stats)
    return scaled.unpivot(
        ["transaction_id", "split"], list(stats), "feature", "scaled_value"
    ).select("transaction_id", "split", "feature", F.col("scaled_value").cast("double"))


def class_weights(train: DataFrame, label: str = "is_fraud", n_classes: int = 2) -> dict[int, float]:
    """``M / (n_classes * n_c)``: every class carries the same total weight."""
    counts = {int(r[label]): int(r["n"]) for r in train.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    return {c: total / (n_classes * n) for c, n in counts.items()}


def with_weights(train: DataFrame, weights: dict[int, float], label: str = "is_fraud") -> DataFrame:
    expr = None
    for c, w in weights.items():
        expr = F.when(F.col(label) == c, F.lit(w)) if expr is None else expr.when(F.col(label) == c, F.lit(w))
    return train.withColumn("weight", (expr if expr is not None else F.lit(None)).cast("double"))
