"""Rule-driven quota selection of stand-in fraud labels, for data sets that
carry no real labels, and exact repeatable samples.

Quotas are shares of the table, so the picked rows grow with the data. Each
pick is a cut of an order ((hash draw, id) or (amount, id)) found by
histogram refinement, then applied as a filter; no pick sorts its candidates
in one task. The label picks are computed as flag columns on one table that
is checkpointed first, because each cut is a separate pass over it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.columns import HASH_BITS, unit_hash_bits
from cardwatch.operators.selection import first_rows_condition, kth_rows
from cardwatch.operators.sequence import with_previous

# Label quotas: 4 percent of rows are labelled; of that target, 40 percent
# come from large amounts, 30 from rapid repeats and 20 from night-time
# international payments; the rest is a uniform top-up. Kept as integer
# numerators so that floors are exact.
TARGET_PER_HUNDRED = 4
SHARE_TENTHS = {"high": 4, "rapid": 3, "intl": 2}
HIGH_POOL_FACTOR = 3
RAPID_MINUTES = 10.0
NIGHT_BEFORE_HOUR = 6
SAMPLE_PER_HUNDRED = 1


def label_target(n_rows: int, per_hundred: int = TARGET_PER_HUNDRED) -> int:
    return (per_hundred * n_rows) // 100


def share(target: int, pick: str, share_tenths: dict[str, int] | None = None) -> int:
    return ((share_tenths or SHARE_TENTHS)[pick] * target) // 10


def hash_order(salt: str, key: str = "transaction_id") -> Column:
    return unit_hash_bits(salt, key)


def first_by_hash(df: DataFrame, salt: str, n: int, key: str = "transaction_id", count: int | None = None) -> Column:
    """Condition true on the ``n`` rows of ``df`` with the smallest hash draw
    (ties to the smaller key); ``count`` is the row count of ``df`` if known."""
    return first_rows_condition(df, hash_order(salt, key), key, n, count=count, even=2**HASH_BITS)


def largest_condition(df: DataFrame, n: int, value: str = "amount", key: str = "transaction_id") -> Column:
    """Condition true on the ``n`` rows with the largest non-null ``value``,
    ties to the smaller key."""
    return first_rows_condition(df, -F.col(value), key, n)


def high_amount_flag(t: DataFrame, n_rows: int, per_hundred: int = TARGET_PER_HUNDRED, share_tenths=None) -> Column:
    q = share(label_target(n_rows, per_hundred), "high", share_tenths)
    pool_size = HIGH_POOL_FACTOR * q
    amounts, _ = kth_rows(t, -F.col("amount"), "transaction_id", [])
    pool_cond = first_rows_condition(t, -F.col("amount"), "transaction_id", pool_size, count=amounts)
    pool = t.filter(pool_cond)
    return pool_cond & first_by_hash(pool, "high", q, count=min(pool_size, amounts))


def rapid_candidates() -> Column:
    return F.col("gap_micros") < F.lit(int(RAPID_MINUTES * 60_000_000))


def intl_candidates() -> Column:
    return F.coalesce((F.col("location") == "International") & (F.col("hour") < NIGHT_BEFORE_HOUR), F.lit(False))


def rapid_flag(tg: DataFrame, n_rows: int, per_hundred: int = TARGET_PER_HUNDRED, share_tenths=None) -> Column:
    cand = F.coalesce(rapid_candidates(), F.lit(False))
    q = share(label_target(n_rows, per_hundred), "rapid", share_tenths)
    return cand & first_by_hash(tg.filter(cand), "rapid", q)


def intl_flag(t: DataFrame, n_rows: int, per_hundred: int = TARGET_PER_HUNDRED, share_tenths=None) -> Column:
    q = share(label_target(n_rows, per_hundred), "intl", share_tenths)
    return intl_candidates() & first_by_hash(t.filter(intl_candidates()), "intl", q)


def label_by_quota(
    t: DataFrame, per_hundred: int = TARGET_PER_HUNDRED, share_tenths: dict[str, int] | None = None
) -> DataFrame:
    """Add ``high``, ``rapid``, ``intl`` and ``fill`` pick flags, ``label``
    (exactly floor(per_hundred% of rows) ones) and ``pick`` (the first pick
    that chose the row). ``share_tenths`` gives each rule pick's share of the
    target in tenths (default 4, 3 and 2). ``t`` must be cleaned payments with
    calendar features; it is checkpointed with its gaps, since every quota cut
    reads it again, and with the draw of the top-up, which nearly every row needs."""
    tg = with_previous(t).withColumn("fill_draw", hash_order("fill")).checkpoint()
    n_rows = tg.count()
    target = label_target(n_rows, per_hundred)
    flags = {
        "high": high_amount_flag(tg, n_rows, per_hundred, share_tenths),
        "rapid": rapid_flag(tg, n_rows, per_hundred, share_tenths),
        "intl": intl_flag(tg, n_rows, per_hundred, share_tenths),
    }
    flagged = tg.withColumns({k: F.coalesce(v, F.lit(False)) for k, v in flags.items()})
    picked = F.col("high") | F.col("rapid") | F.col("intl")
    n_picked = flagged.filter(picked).count()
    rest = target - n_picked
    remaining = flagged.filter(~picked)
    first = first_rows_condition(remaining, "fill_draw", "transaction_id", rest, count=n_rows - n_picked, even=2**HASH_BITS)
    out = flagged.withColumn("fill", ~picked & first).drop("fill_draw")
    pick = (
        F.when(F.col("high"), F.lit("high"))
        .when(F.col("rapid"), F.lit("rapid"))
        .when(F.col("intl"), F.lit("intl"))
        .when(F.col("fill"), F.lit("fill"))
    )
    return out.withColumns({"label": F.when(pick.isNotNull(), 1).otherwise(0).cast("int"), "pick": pick})


def exact_sample(t: DataFrame, per_hundred: int = SAMPLE_PER_HUNDRED, salt: str = "sample") -> DataFrame:
    """Exactly floor(per_hundred% of rows) rows with the smallest hash draw:
    the same rows however the table is split or ordered."""
    keys = t.select("transaction_id", hash_order(salt).alias("draw")).checkpoint()
    total = keys.count()
    n = (per_hundred * total) // 100
    first = first_rows_condition(keys, hash_order(salt), "transaction_id", n, count=total, even=2**HASH_BITS, stored="draw")
    return t.filter(first)
