"""Exact order statistics without funnelling rows through one task.

``orderBy(...).limit(n)`` and ``row_number()`` over an unpartitioned window
move every candidate row into a single task, which fails once ``n`` is a share
of a large table (a 1% sample, a 30% test side, the largest 5% of amounts).
Here the k-th row of an order is found by histogram refinement instead:

* approximate quantiles of the candidate values give bucket edges, and every
  edge value gets a bucket of its own, so that a value held by many rows never
  shares a bucket with others and every other bucket holds a small share;
* one aggregation counts rows per bucket (a few thousand numbers reach the
  Spark driver);
* the bucket holding rank k becomes the new candidate range, until it holds
  at most ``max_ranked_rows`` rows, which are then ranked exactly;
* a bucket whose values are all equal (one value held by a huge number of
  rows) is resolved on the unique tie-break column instead.

Hash draws are spread evenly over a known range, so buckets of equal width serve
them as well and the pass for the quantiles is saved.

The answer is a pair (value, tie) that cuts the order, so "the first k rows"
becomes a plain filter ``(v, id) <= (v*, id*)`` that Spark evaluates in place,
with no shuffle and no broadcast of the chosen rows.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_RANKED_ROWS = 1_000_000
HISTOGRAM_BUCKETS = 1024
_MAX_DEPTH = 60
# Largest per-range table that is broadcast; larger ones join normally.
MAX_BROADCAST_ROWS = 100_000


def small_side(df: DataFrame, rows: int) -> DataFrame:
    """``df`` marked for broadcast when its known row count is within
    ``MAX_BROADCAST_ROWS``; otherwise left to the planner."""
    return F.broadcast(df) if rows <= MAX_BROADCAST_ROWS else df


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _edges(values: DataFrame, buckets: int) -> list[float]:
    """Ascending bucket edges for column ``_v``: every approximate quantile q
    and the next double above it, so [q, next) holds q alone and the buckets
    between hold about 1/``buckets`` of the rows."""
    probs = [i / buckets for i in range(1, buckets)]
    cuts = set(values.approxQuantile("_v", probs, 1.0 / (4 * buckets)))
    return sorted(cuts | {math.nextafter(q, math.inf) for q in cuts if q < sys.float_info.max})


def _value(value: str | Column) -> Column:
    """The ordered value as a double; adding zero makes -0.0 and 0.0 the same."""
    return _as_col(value).cast("double") + F.lit(0.0)


def _bucket_counts(sub: DataFrame, edges: list[float]) -> list[tuple[int, int, float, float]]:
    splits = [-math.inf, *edges, math.inf]
    return _counts(Bucketizer(splits=splits, inputCol="_v", outputCol="_b", handleInvalid="keep").transform(sub))


def _counts(bucketed: DataFrame) -> list[tuple[int, int, float, float]]:
    """Number, rows, smallest and largest value of every bucket ``_b``."""
    rows = (
        bucketed.groupBy("_b")
        .agg(F.count(F.lit(1)).alias("n"), F.min("_v").alias("lo"), F.max("_v").alias("hi"))
        .collect()
    )
    return sorted((int(r["_b"]), int(r["n"]), float(r["lo"]), float(r["hi"])) for r in rows)


def _range(cand: DataFrame, lo: float | None, hi: float | None) -> DataFrame:
    sub = cand
    if lo is not None:
        sub = sub.filter(F.col("_v") >= F.lit(lo))
    if hi is not None:
        sub = sub.filter(F.col("_v") < F.lit(hi))
    return sub


def _rank_small(sub: DataFrame, ks: Sequence[int]) -> dict[int, tuple[float, int]]:
    """Exact ranks inside a candidate set already known to be small."""
    w = Window.orderBy("_v", "_t")
    got = (
        sub.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn").isin(*[int(k) for k in ks]))
        .select("_rn", "_v", "_t")
        .collect()
    )
    return {int(r["_rn"]): (float(r["_v"]), int(r["_t"])) for r in got}


def _kth_many(
    cand: DataFrame,
    needs: Sequence[int],
    n_in: int,
    max_ranked_rows: int,
    buckets: int,
    lo: float | None = None,
    hi: float | None = None,
    depth: int = 0,
    even: int | None = None,
) -> dict[int, tuple[float, int]]:
    """Rows at 1-based ranks ``needs`` among candidates with lo <= value < hi
    (``n_in`` of them). One histogram serves every rank; only buckets that
    hold a wanted rank are refined further. ``even`` as in ``kth_rows``."""
    sub = _range(cand, lo, hi)
    if n_in <= max_ranked_rows:
        return _rank_small(sub, needs)
    if depth >= _MAX_DEPTH:
        raise RuntimeError(f"{n_in} rows could not be told apart after {depth} refinements; are the tie values unique?")
    if even is None:
        edges = _edges(sub, buckets)
        hist = _bucket_counts(sub, edges)
        splits = [-math.inf, *edges, math.inf]
    else:
        width = even / buckets
        hist = _counts(sub.withColumn("_b", F.floor(F.col("_v") / F.lit(width))))
        splits = [i * width for i in range(buckets + 1)]
    out: dict[int, tuple[float, int]] = {}
    before = 0
    pending = sorted(set(needs))
    for b, n, vmin, vmax in hist:
        inside = [k for k in pending if before < k <= before + n]
        if inside:
            local = [k - before for k in inside]
            if vmin == vmax:
                # One value fills the bucket: order those rows by the unique tie column.
                same = cand.filter(F.col("_v") == F.lit(vmin)).select(
                    F.col("_t").cast("double").alias("_v"), F.col("_t").alias("_t")
                )
                got = _kth_many(same, local, n, max_ranked_rows, buckets, depth=depth + 1)
                got = {k: (vmin, t) for k, (_, t) in got.items()}
            else:
                # The outer buckets have no edge of their own and keep the range's.
                b_lo = lo if math.isinf(splits[b]) else splits[b]
                b_hi = hi if math.isinf(splits[b + 1]) else splits[b + 1]
                got = _kth_many(cand, local, n, max_ranked_rows, buckets, b_lo, b_hi, depth + 1)
            out.update({k + before: v for k, v in got.items()})
        before += n
    return out


def _candidates(df: DataFrame, value: str | Column, tie: str) -> DataFrame:
    return df.select(_value(value).alias("_v"), F.col(tie).alias("_t")).filter(F.col("_v").isNotNull())


def kth_rows(
    df: DataFrame,
    value: str | Column,
    tie: str,
    ks: Sequence[int],
    max_ranked_rows: int = MAX_RANKED_ROWS,
    buckets: int = HISTOGRAM_BUCKETS,
    count: int | None = None,
    even: int | None = None,
) -> tuple[int, dict[int, tuple[float, int]]]:
    """The rows at 1-based ranks ``ks`` in (value, tie) ascending order among
    rows with a non-null value, as {k: (value, tie)}, and the candidate count
    (pass ``count`` when it is already known, to save a pass). Ranks beyond
    the count are absent. ``even``, a power of two, says that the values are
    spread evenly from 0 to below it."""
    cand = _candidates(df, value, tie)
    if count is None:
        count = cand.count()
    wanted = sorted({int(k) for k in ks if 1 <= k <= count})
    if not wanted:
        return count, {}
    return count, _kth_many(cand, wanted, count, max_ranked_rows, buckets, even=even)


def first_rows_condition(
    df: DataFrame,
    value: str | Column,
    tie: str,
    n: int,
    max_ranked_rows: int = MAX_RANKED_ROWS,
    count: int | None = None,
    even: int | None = None,
    stored: str | None = None,
) -> Column:
    """A condition true on exactly the first ``n`` rows of (value, tie)
    ascending order among rows with a non-null value (all of them if fewer),
    and false (never NULL) on every other row. ``count``, when given, must be
    the number of rows of ``df`` with a non-null value. ``even`` as in
    ``kth_rows``; ``stored`` names a column of ``df`` that holds ``value``
    already, so that the passes over ``df`` need not work it out again."""
    v = _as_col(value).cast("double")
    if n <= 0:
        return F.lit(False)
    if count is not None and n >= count:
        return v.isNotNull()
    count, cut = kth_rows(df, stored or value, tie, [n], max_ranked_rows, count=count, even=even)
    if n >= count:
        return v.isNotNull()
    cv, ct = cut[n]
    # Most rows lie above the cut, and for them ``value`` is worked out once.
    cond = (v <= F.lit(cv)) & ((v < F.lit(cv)) | (F.col(tie) <= F.lit(ct)))
    return F.coalesce(cond, F.lit(False))


def exact_percentiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    tie: str = "transaction_id",
    max_ranked_rows: int = MAX_RANKED_ROWS,
) -> list[float | None]:
    """Exact percentiles with linear interpolation between neighbouring
    ranks: for sorted x_0..x_{n-1} and h = p (n - 1), x_floor(h) +
    (h - floor(h)) (x_ceil(h) - x_floor(h)). None when no value is present."""
    cand = _candidates(df, value, tie)
    count = cand.count()
    if count == 0:
        return [None for _ in probs]
    ks = set()
    plan = []
    for p in probs:
        h = p * (count - 1)
        lo, hi = math.floor(h), math.ceil(h)
        ks.update([lo + 1, hi + 1])
        plan.append((h, lo, hi))
    got = _kth_many(cand, sorted(ks), count, max_ranked_rows, HISTOGRAM_BUCKETS)
    out = []
    for h, lo, hi in plan:
        a, b = got[lo + 1][0], got[hi + 1][0]
        out.append(a + (h - lo) * (b - a))
    return out


def rank_rows(
    df: DataFrame,
    value: str | Column,
    tie: str,
    name: str = "rank",
    max_ranked_rows: int = MAX_RANKED_ROWS,
) -> DataFrame:
    """Add a 1-based gap-free rank in (value, tie) ascending order.

    Small inputs are ranked in one window. Larger ones are cut into ranges
    by approximate quantiles; each range is ranked in its own task and
    shifted by the row count of the ranges before it (one row per range,
    broadcast). A range that holds a single value repeated on more rows than
    one task should rank is ordered by ``tie`` alone, so it is ranked by a
    recursive call on ``tie`` (unique, so the recursion ends)."""
    v = _value(value)
    keyed = df.withColumn("_v", v)
    count = keyed.count()
    if count <= max_ranked_rows:
        return keyed.withColumn(name, F.row_number().over(Window.orderBy("_v", tie)).cast("long")).drop("_v")
    n_buckets = max(2, math.ceil(4 * count / max_ranked_rows))
    edges = _edges(keyed, n_buckets)
    splits = [-math.inf, *edges, math.inf]
    bucketed = Bucketizer(splits=splits, inputCol="_v", outputCol="_b", handleInvalid="keep").transform(keyed)
    sizes = _bucket_counts(keyed, edges)
    offsets, before = [], 0
    for b, n, _, _ in sizes:
        offsets.append((float(b), before))
        before += n
    heavy = [float(b) for b, n, vmin, vmax in sizes if n > max_ranked_rows and vmin == vmax]
    spark = df.sparkSession
    offset_table = spark.createDataFrame(offsets, "_b double, _offset long")
    normal = bucketed.filter(~F.col("_b").isin(heavy)) if heavy else bucketed
    ranked = normal.join(small_side(offset_table, len(offsets)), "_b").withColumn(
        name,
        (F.col("_offset") + F.row_number().over(Window.partitionBy("_b").orderBy("_v", tie))).cast("long"),
    ).drop("_v", "_b", "_offset")
    offset_of = dict(offsets)
    for b in heavy:
        same = bucketed.filter(F.col("_b") == F.lit(b)).drop("_v", "_b")
        sub = rank_rows(same, F.col(tie), tie, name, max_ranked_rows)
        ranked = ranked.unionByName(sub.withColumn(name, (F.col(name) + F.lit(offset_of[b])).cast("long")))
    return ranked
