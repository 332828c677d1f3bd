"""Shared storage locations taken from the caller's Spark session.

Jobs that write (the lake, the warehouse, streaming checkpoints) and jobs that
cut lineage need a folder every executor can reach. That folder is the one the
cluster names in ``spark.checkpoint.dir``; jobs never fall back to a
machine-local temporary folder unless Spark runs in local mode.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir``. When it is unset and Spark runs in local
    mode, a fresh local folder is made and registered; on a cluster an unset
    value is an error, because executors need one shared location.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="reelhouse-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` as a Parquet table in the session's shared folder, read back.

    Cuts lineage and keeps a costly result for several readers; a lost
    executor loses none of it.
    """
    path = work_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder.

    Used before a job overwrites a location it has read from, and to bound
    the plan of iterative jobs. Reliable checkpoints survive executor loss.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
