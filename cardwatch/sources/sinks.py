"""Writers: replaceable Parquet tables, day-partitioned tables and CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.sources.versions import current, publish
from cardwatch.sources.workspace import COMPRESSION

# Full microsecond precision; Spark's default CSV format cuts to milliseconds.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# A CSV file whose texts may hold line breaks is read by one task. A spreadsheet
# holds 1,048,576 lines, the header among them.
ROWS_PER_CSV_FILE = 1_000_000


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Create or replace the table at ``path``. The version before stays
    readable until the new one is complete, and for those who read it already."""

    def write(folder: str) -> None:
        df.write.parquet(folder, partitionBy=partition_by, compression=COMPRESSION)

    publish(df.sparkSession, path, write)


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """The current version of the table at ``path``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(current(spark, path))


def _csv_options() -> dict[str, str]:
    """Shared by writer and reader. NULL is written as ``\\N`` so that it
    stays distinct from an empty string (a text of exactly ``\\N`` would read
    back as NULL)."""
    return {
        "header": "true",
        "timestampNTZFormat": CSV_TIMESTAMP_FORMAT,
        "timestampFormat": CSV_TIMESTAMP_FORMAT,
        "nullValue": "\\N",
        "escape": '"',
        "encoding": "UTF-8",
        "multiLine": "true",
    }


def export_csv(df: DataFrame, path: str) -> None:
    """CSV with a header line. A folder of part files is written in parallel;
    text with commas, quotes, line breaks or non-ASCII letters round-trips."""
    df.write.mode("overwrite").options(**_csv_options(), maxRecordsPerFile=ROWS_PER_CSV_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """An export read back; without a schema, all columns of its header as text."""
    reader = spark.read.options(**_csv_options())
    return (reader if schema is None else reader.schema(schema)).csv(path)


def write_day_partitioned(df: DataFrame, path: str, ts_col: str, day_col: str = "transaction_day") -> None:
    """Replace the table at ``path`` with one folder per calendar day of
    ``ts_col``, so that readers filtering on ``day_col`` skip other days."""
    out = df.withColumn(day_col, F.to_date(F.col(ts_col)))
    # No shuffle: a day can hold far more than one task should write, so each
    # task writes its own rows, sorted so that it keeps one file open at a time.
    out = out.sortWithinPartitions(day_col)
    write_table(out, path, [day_col])
