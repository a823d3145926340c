"""Column expressions shared by every job.

Everything here returns a ``Column`` built from Spark's built-in functions, so
it stays inside whole-stage code generation; nothing calls back into Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical spellings of the three category columns, as the reports expect them.
MERCHANT_CATEGORIES = ["Retail", "Online", "Restaurant", "Gas Station", "Travel", "Grocery"]
LOCATIONS = ["Domestic", "International"]
DEVICE_TYPES = ["POS", "Online", "Mobile"]

CATEGORY_DOMAINS = {
    "merchant_category": MERCHANT_CATEGORIES,
    "location": LOCATIONS,
    "device_type": DEVICE_TYPES,
}

SEED = 42
HASH_BITS = 52
_EPOCH = "1970-01-01 00:00:00"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def canonical(c: str | Column, values: Sequence[str]) -> Column:
    """Trim, match ignoring case against ``values`` and return the canonical
    spelling; anything else (including NULL) becomes NULL."""
    key = F.lower(F.trim(col(c)))
    expr = None
    for v in values:
        branch = key == F.lit(v.lower())
        expr = F.when(branch, F.lit(v)) if expr is None else expr.when(branch, F.lit(v))
    return expr.otherwise(F.lit(None).cast("string"))


def unit_hash_bits(salt: str, key: str | Column, seed: int = SEED) -> Column:
    """First 13 hex digits of md5('<seed>:<salt>:<key>') as a 52-bit integer.

    Depends only on the key, never on partitioning or row order, so every draw
    that uses it is repeatable on any cluster layout."""
    text = F.concat(F.lit(f"{seed}:{salt}:"), col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("long")


def unit_hash(salt: str, key: str | Column, seed: int = SEED) -> Column:
    """``unit_hash_bits`` scaled into [0, 1)."""
    return unit_hash_bits(salt, key, seed) / F.lit(float(2**HASH_BITS))


def round_half(c: str | Column, digits: int = 2) -> Column:
    """Round to ``digits`` places with a tiny nudge away from zero, so that a
    double whose binary value sits just below an exact half rounds the same
    way in every engine."""
    x = col(c)
    return F.round(x + F.signum(x) * F.lit(1e-9), digits)


def pct(numerator: str | Column, denominator: str | Column) -> Column:
    """100 * numerator / denominator; NULL when the denominator is 0 or NULL."""
    return F.try_divide(col(numerator).cast("double") * F.lit(100.0), col(denominator).cast("double"))


def micros_between(earlier: str | Column, later: str | Column) -> Column:
    """Exact microseconds between two zone-less timestamps. Subtracting them
    directly keeps the session's time zone and its clock changes out."""
    seconds = (col(later) - col(earlier)).cast("interval second").cast("decimal(18,6)")
    return (seconds * F.lit(1_000_000)).cast("long")


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp."""
    return micros_between(F.lit(_EPOCH).cast("timestamp_ntz"), ts)


def minutes_between(earlier: str | Column, later: str | Column) -> Column:
    """Exact gap in minutes: integer microseconds divided by 60,000,000."""
    return micros_between(earlier, later) / F.lit(60_000_000.0)


def flag(cond: Column) -> Column:
    """1 when ``cond`` is true, 0 when it is false or NULL."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def points(cond: Column, value: int) -> Column:
    """``value`` when the rule fires, 0 when it does not or its input is NULL."""
    return F.when(cond, F.lit(value)).otherwise(F.lit(0))


def is_international(location: str | Column) -> Column:
    return F.lower(F.trim(col(location))) == F.lit("international")
