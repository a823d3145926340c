"""Where jobs keep the tables they write.

Output tables, quarantine tables, stream checkpoints and saved models live
under the shared folder the cluster names as its checkpoint directory, so that
every executor can reach them and they survive the loss of any one machine.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Of the Parquet tables that jobs write: smaller files than Spark's default, for little more work.
COMPRESSION = "zstd"


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    The configured folder is stable across applications, which lets a
    restarted stream find its checkpoint; the per-application folder that
    ``SparkContext.setCheckpointDir`` creates is used only when no folder is
    configured."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def dataset_key(data_dir: str) -> str:
    """A short, stable folder name for one input data set."""
    norm = os.path.abspath(data_dir) if "://" not in data_dir else data_dir
    tail = re.sub(r"[^A-Za-z0-9_.-]", "_", norm.rstrip("/").split("/")[-1]) or "data"
    digest = hashlib.sha1(norm.encode()).hexdigest()[:10]
    return f"{tail}-{digest}"


def output_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Folder for one output of the jobs run over ``data_dir``."""
    return "/".join([checkpoint_root(spark), "cardwatch", dataset_key(data_dir), *parts])


def computed_once(df: DataFrame) -> DataFrame:
    """``df`` computed once, kept as Parquet in the shared folder and read back.

    For tables that several later passes read. Parquet takes a fraction of the
    space of a Spark checkpoint, and each pass reads only the columns it needs."""
    path = f"{checkpoint_root(df.sparkSession)}/cardwatch/steps/{uuid.uuid4().hex}"
    df.write.parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)
