"""Stored tables with versions: readers never see half of a write.

Every write goes to a new folder. Only when it is complete does a small pointer
name that folder as the current version. A job that stops before leaves the old
version current, and whoever still reads an old version keeps it. Tables written
under one version change together."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from itertools import count

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def _newest(spark: SparkSession, root: str, upto: int | None = None) -> tuple[int, str | None]:
    """Number and folder of the newest version, or of the newest up to ``upto``."""
    try:
        pointers = spark.read.schema("folder string, version long").parquet(f"{root}/pointers")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return -1, None
    if upto is not None:
        pointers = pointers.where(F.col("version") <= upto)
    number, folder = pointers.agg(F.max("version"), F.max_by("folder", "version")).first()
    return (-1, None) if number is None else (number, folder)


def publish(spark: SparkSession, root: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a new folder, then make it the current version of
    ``root``. Of two writers at the same time, the later pointer counts."""
    name = uuid.uuid4().hex
    write(f"{root}/versions/{name}")
    for number in count(_newest(spark, root)[0] + 1):
        pointer = spark.createDataFrame([(name,)], "folder string").coalesce(1)
        try:
            pointer.write.mode("errorifexists").parquet(f"{root}/pointers/version={number}")
        except AnalysisException as e:  # another writer took this number
            if e.getCondition() != "PATH_ALREADY_EXISTS":
                raise
        else:
            return f"{root}/versions/{name}"


def current(spark: SparkSession, root: str, version: int | None = None) -> str:
    """Folder of the current version of ``root``, or of what was current when
    ``version`` (counted from 0) was published."""
    _, folder = _newest(spark, root, version)
    if folder is None:
        raise FileNotFoundError(f"no version of {root} has been published")
    return f"{root}/versions/{folder}"
