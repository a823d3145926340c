"""Input tables of the corpus jobs, and the shared folder for what they store."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.sources.workspace import checkpoint_root

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"
PAGES = "page_id long, url string, html string"
EMBEDDINGS = "vec_id long, embedding array<float>, label int"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents", DOCUMENTS)


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder of this run under the cluster's shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/cardwatch-corpus/{job}-{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to shared storage and read back, so that later
    passes neither recompute it nor depend on any executor's local files."""
    spark = df.sparkSession
    path = run_folder(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def learning_fold(doc_id: str, folds: int, held_out: int):
    """True for documents that a model may learn from: crc32 of the id's
    decimal text modulo ``folds`` differs from ``held_out``."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds != held_out, F.lit(True))
