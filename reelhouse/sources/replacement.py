"""Replacing whole partitions of a Parquet table so that a stopped job loses no rows.

Spark removes a partition's old files before the new ones take their place. A job that dies between the two
would lose the partition, and rows that were read from it could not be computed again. The new
partitions are therefore written beside the table first. A log entry says when they are complete, and
another when they are in place. A replacement that is complete but not in place is finished before the
next one, or by :func:`finish_replacements`, from the copy alone.

    <path>/_replacing/<name>       the new partitions
    <path>/_replacements/*.parquet name, placed

Readers can find a partition missing for the moment in which its files are exchanged. One writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.sources.lake import open_lake_table

LOG = "name string, placed boolean, partition_by array<string>"


def _record(spark: SparkSession, path: str, *entry) -> None:
    spark.createDataFrame([entry], LOG).coalesce(1).write.mode("append").parquet(f"{path}/_replacements")


def prepare_replacement(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write the new partitions beside the table; ``rows`` may come from the table itself."""
    name = uuid.uuid4().hex
    rows.hint("rebalance", *partition_by).write.parquet(f"{path}/_replacing/{name}")
    _record(rows.sparkSession, path, name, False, list(partition_by))


def finish_replacements(spark: SparkSession, path: str) -> int:
    """Put every complete replacement in place that is not there yet; returns their number."""
    log = open_lake_table(spark, f"{path}/_replacements")
    if log is None:
        return 0
    waiting = log.groupBy("name").agg(F.bool_or("placed").alias("placed"), F.first("partition_by").alias("partition_by")).where("not placed").collect()
    for entry in waiting:
        copy = f"{path}/_replacing/{entry['name']}"
        rows = spark.read.parquet(copy)
        rows.hint("rebalance", *entry["partition_by"]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy(*entry["partition_by"]).parquet(path)
        _record(spark, path, entry["name"], True, entry["partition_by"])
        spark.createDataFrame([], rows.schema).write.mode("overwrite").parquet(copy)  # keeps no second copy of the rows
    return len(waiting)


def replace_partitions(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace every partition of the table at ``path`` that ``rows`` has rows for; others stay.

    ``rows`` must hold all rows that those partitions are to have. Call
    :func:`finish_replacements` before reading what ``rows`` is made from.
    """
    prepare_replacement(rows, path, partition_by)
    finish_replacements(rows.sparkSession, path)
