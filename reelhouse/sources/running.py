"""Running tables: one current row per key, kept up to date by small merges.

Rows are dealt to buckets by a hash of their key. A merge reads and rewrites
only the buckets whose keys arrive, each into a new folder, and then appends
one small file to the table's log that names the new folders. That file
appears as a whole or not at all, so readers see either all of a merge or
nothing of it, and never miss the table while it is written.

    <path>/log/*.parquet            bucket, version, folder, batch
    <path>/data/<name>/bucket=<n>   the rows of a bucket

One writer at a time. Folders that no log entry names any more, or that a stopped merge
left behind, can be removed when no reader is at work.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelhouse.operators.versions import latest_by
from reelhouse.sources.lake import open_lake_table

LOG = "bucket int, version long, folder string, batch string"
VERSION = "_version"


def _log(spark: SparkSession, path: str) -> DataFrame:
    found = open_lake_table(spark, f"{path}/log")
    return spark.createDataFrame([], LOG) if found is None else found


def bucket_folders(spark: SparkSession, path: str) -> dict[int, str]:
    """Where each bucket's current rows are; at most as many entries as buckets."""
    newest = _log(spark, path).groupBy("bucket").agg(F.max_by("folder", "version").alias("folder"))
    return {r["bucket"]: f"{path}/data/{r['folder']}/bucket={r['bucket']}" for r in newest.collect()}


def read_running(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table as the last finished merge left it, with the columns of ``schema``; empty before the first."""
    folders = list(bucket_folders(spark, path).values())
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def merge_rows(rows: DataFrame, path: str, key: Sequence[str], order: Sequence[str] = (), batch: str | None = None, buckets: int = 64) -> int:
    """Merge ``rows`` into the running table at ``path``; returns the number of buckets rewritten.

    The row of a key that is greatest in ``order`` stays, NULL being lowest; of equal
    ones, and without ``order``, the newly merged one does. ``batch`` names what is merged: a batch
    that the log already holds is left out, so a replay changes nothing. ``buckets`` must stay the same over a table's life.
    """
    spark = rows.sparkSession
    log = _log(spark, path)
    known = log.agg(F.max("version"), F.max(F.col("batch").eqNullSafe(F.lit(batch)))).first()
    if batch is not None and known[1]:
        return 0
    version = (known[0] or 0) + 1
    bucket = F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int")
    arriving = rows.withColumn(VERSION, F.lit(version).cast("long"))
    touched = [r[0] for r in arriving.select(bucket).distinct().collect()]
    if not touched:
        return 0
    folders = bucket_folders(spark, path)
    present = [folders[b] for b in touched if b in folders]
    if present:
        arriving = arriving.unionByName(spark.read.schema(arriving.schema).parquet(*present))
    name = f"{version}-{uuid.uuid4().hex[:8]}"
    (latest_by(arriving, list(key), [*order, VERSION]).withColumn("bucket", bucket).hint("rebalance", "bucket")
     .write.partitionBy("bucket").parquet(f"{path}/data/{name}"))
    entries = spark.createDataFrame([(b, version, name, batch) for b in touched], LOG)
    entries.coalesce(1).write.mode("append").parquet(f"{path}/log")
    return len(touched)
