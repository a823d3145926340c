"""From raw documents to a tokenised training mixture.

Each stage reads what the one before it kept, stored as Parquet on shared
storage, so a lost executor or a restart costs one stage at most."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.llm import mixing, near_copies, pieces, secrets, toxicity
from cardwatch.llm.tables import read_documents, run_folder


def toxic_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the toxicity model rejects."""
    return toxicity.drop_toxic(spark, docs, data_dir)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of exact and near copies."""
    return near_copies.drop_near_copies(docs)


def leaked_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    return secrets.redact_secrets(docs, run_folder(spark, "secret-ledger"))


def source_mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target shares."""
    return mixing.mix_documents(docs)


def piece_encoding(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of every document of the mixture."""
    return pieces.encode_documents(docs, ["doc_id"])


STAGES = [
    ("toxicity", toxic_documents),
    ("near duplicates", near_duplicates),
    ("secrets", leaked_secrets),
    ("source mixture", source_mixture),
    ("piece encoding", piece_encoding),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs, folder = read_documents(spark, data_dir), run_folder(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
