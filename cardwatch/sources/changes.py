"""Keyed tables kept as small change files that are merged from time to time.

An update writes only the rows it changes, as a numbered change. The current
table holds the newest version of every key. So that readers need not go
through all changes ever made, they are merged now and then; a merge counts
once its mark is written, and until then readers use the one before it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Changes between two merges: more make reading slower, fewer make writing dearer.
MERGE_EVERY = 50
_NUMBER = "change"
_MARK = T.StructType([T.StructField("id", T.LongType())])


def _numbered(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows under ``path`` with the number of their folder; none if it does not exist yet."""
    full = T.StructType([*schema.fields, T.StructField(_NUMBER, T.LongType())])
    try:
        return spark.read.schema(full).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], full)


def create(rows: DataFrame, path: str) -> None:
    """Start a table at ``path`` with ``rows``, each key once."""
    rows.write.parquet(f"{path}/merged/{_NUMBER}=-1")


def write_change(rows: DataFrame, path: str, number: int) -> None:
    """Store the rows of change ``number``; writing a change again replaces it."""
    rows.write.mode("overwrite").parquet(f"{path}/changes/{_NUMBER}={number}")


def read_change(spark: SparkSession, path: str, schema: T.StructType, number: int) -> DataFrame:
    """The rows of change ``number``."""
    return spark.read.schema(schema).parquet(f"{path}/changes/{_NUMBER}={number}")


def last_change(spark: SparkSession, path: str) -> int:
    """Number of the last change that holds rows, -1 if there is none."""
    last = _numbered(spark, f"{path}/changes", T.StructType()).agg(F.max(_NUMBER)).first()[0]
    return _merged_up_to(spark, path) if last is None else last


def _merged_up_to(spark: SparkSession, path: str) -> int:
    last = _numbered(spark, f"{path}/marks", _MARK).agg(F.max(_NUMBER)).first()[0]
    return -1 if last is None else last


def read_current(spark: SparkSession, path: str, schema: T.StructType, key: str, only: DataFrame | None = None) -> DataFrame:
    """The newest version of every key. ``only`` keeps the rows that match one
    of its rows in all of its columns, which must never change for a key.

    Only the changes since the last merge are grouped; merged rows stay where
    they are unless a change replaces them."""
    upto = _merged_up_to(spark, path)
    merged = _numbered(spark, f"{path}/merged", schema).where(F.col(_NUMBER) == upto).drop(_NUMBER)
    newer = _numbered(spark, f"{path}/changes", schema).where(F.col(_NUMBER) > upto)
    single = newer.agg(F.count_distinct(_NUMBER)).first()[0] < 2
    if only is not None:
        merged, newer = (x.join(only, only.columns, "left_semi").select(x.columns) for x in (merged, newer))
    if single:  # a change holds each key once
        newest = newer.select(schema.names)
    else:
        newest = newer.groupBy(F.col(key).alias("_key")).agg(F.max_by(F.struct(*schema.names), _NUMBER).alias("row")).select("row.*")
    return merged.join(newest.select(key), key, "left_anti").select(schema.names).unionByName(newest)


def merge_changes(spark: SparkSession, path: str, schema: T.StructType, key: str, upto: int, every: int = MERGE_EVERY) -> None:
    """Merge all changes up to number ``upto``, the last one written, if that
    completes ``every`` of them."""
    if upto % every != every - 1:
        return
    if _merged_up_to(spark, path) >= upto:
        return
    read_current(spark, path, schema, key).write.mode("overwrite").parquet(f"{path}/merged/{_NUMBER}={upto}")
    spark.range(1).write.mode("overwrite").parquet(f"{path}/marks/{_NUMBER}={upto}")
