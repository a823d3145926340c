"""Number the rows of a large table in order, without a task that sees them all."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.llm.tables import stored
from cardwatch.llm.words import fresh_name


def numbered(rows: DataFrame, order: list[str], group: list[str] | None = None, name: str = "number") -> DataFrame:
    """``rows`` with ``name``: 0, 1, 2 ... along ``order`` within each ``group``
    (over the whole table without one). Nulls come first, and rows that are
    equal in all of these columns are numbered in any order.

    Range partitions hold the sorted rows, so a group of any size spreads over
    as many tasks as it needs; the rows before each partition are counted, one
    figure per partition and group, and added to the places inside it."""
    group = group or []
    part, place, first, before = (fresh_name(rows.columns, c) for c in ("part", "place", "first", "before"))
    keys = [*group, *order]
    placed = stored(
        rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
        .withColumns({part: F.spark_partition_id(), place: F.monotonically_increasing_id()}),
        "numbered-rows",
    )
    earlier = Window.partitionBy(*group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    parts = stored(
        placed.groupBy(part, *group).agg(F.count("*").alias("n"), F.min(place).alias(first))
        .withColumn(before, F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n"),
        "numbered-parts",
    )
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"p.{c}")) for c in (part, *group)]
    return placed.alias("r").join(parts.alias("p"), same).select(
        *[F.col(f"r.{c}") for c in rows.columns], (F.col(place) - F.col(first) + F.col(before)).alias(name)
    )
