"""What each batch of a lake table holds, recorded beside the batch.

An incremental load needs the table's high-water mark. Each load therefore
records the rows and marks of its batch in ``<table>/_manifest``, taken from the
write itself, so that the next load needn't read the lake. An entry also names the
batch's files. It counts only while these are the files found in the
batch's folder: a batch that was appended to, rewritten or lost no longer
matches, and neither does one whose load stopped before its entry. Such
batches, and only these, are read.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructType, TimestampNTZType, TimestampType

from reelhouse.functions.columns import run_date as run_date_col
from reelhouse.sources.lake import RUN_DATE_COLUMNS, open_lake_table

ENTRY = "run_date date, files string, rows bigint, marks map<string, string>"
_BATCH = re.compile("/".join(rf"{c}=(\d+)" for c in RUN_DATE_COLUMNS) + "/(.+)$")


def mark_columns(schema: StructType) -> dict[str, Column]:
    """The mark of every column that a load could go by: largest id, or latest day."""
    ids = {f.name: F.max(f.name) for f in schema.fields if isinstance(f.dataType, LongType)}
    return ids | {f.name: F.max(F.to_date(f.name)) for f in schema.fields if isinstance(f.dataType, (DateType, TimestampType, TimestampNTZType))}


def batch_files(table: DataFrame) -> dict[dt.date, str]:
    """A digest of the file names of each batch; reads no data."""
    names = defaultdict(list)
    for uri in table.inputFiles():
        if found := _BATCH.search(uri):
            names[dt.date(*map(int, found.groups()[:3]))].append(found[4])
    return {day: hashlib.sha256("\n".join(sorted(files)).encode()).hexdigest() for day, files in names.items()}


def record_batch(spark: SparkSession, path: str, run_date: dt.date, rows: int, marks: dict[str, object]) -> None:
    """Add the entry of a batch that was just written."""
    files = batch_files(spark.read.option("basePath", path).parquet(f"{path}/" + "/".join(
        f"{c}={v}" for c, v in zip(RUN_DATE_COLUMNS, (run_date.year, run_date.month, run_date.day)))))
    entry = (run_date, files[run_date], rows, {c: str(v) for c, v in marks.items() if v is not None})
    spark.createDataFrame([entry], ENTRY).coalesce(1).write.mode("append").parquet(f"{path}/_manifest")


def trusted_entries(spark: SparkSession, path: str, files: dict[dt.date, str]) -> dict[dt.date, dict[str, str]]:
    """Marks of the batches whose entry names the files that are there: one small row per batch."""
    found = open_lake_table(spark, f"{path}/_manifest")
    rows = [] if found is None else found.select("run_date", "files", "marks").collect()
    return {r["run_date"]: r["marks"] for r in rows if files.get(r["run_date"]) == r["files"]}


def batch_figures(history: DataFrame, date_column: str, id_column: str, prefix: str) -> DataFrame:
    """Rows, latest day and largest id of each batch, by run date."""
    return history.groupBy(run_date_col().alias("run_date")).agg(
        F.count(F.lit(1)).alias(f"{prefix}_rows"), F.max(F.to_date(date_column)).alias(f"{prefix}_mark_date"),
        F.max(id_column).alias(f"{prefix}_mark_id"))


def manifest_entries(spark: SparkSession, path: str, date_column: str, id_column: str) -> DataFrame:
    """The newest entry of each batch in the form that :func:`compare_manifest` takes."""
    found = open_lake_table(spark, f"{path}/_manifest")
    rows = spark.createDataFrame([], ENTRY) if found is None else found
    newest = rows.withColumn("_at", F.col("_metadata.file_modification_time")) if found is not None else rows.withColumn("_at", F.lit(None))
    return newest.groupBy("run_date").agg(F.max_by(F.struct("rows", "marks"), "_at").alias("e")).select(
        "run_date", F.col("e.rows").alias("recorded_rows"), F.col("e.marks")[date_column].cast("date").alias("recorded_mark_date"),
        F.col("e.marks")[id_column].cast("bigint").alias("recorded_mark_id"))


def compare_manifest(entries: DataFrame, history: DataFrame, date_column: str = "last_update", id_column: str = "customer_id") -> DataFrame:
    """Each batch of the manifest or the lake: recorded and present figures, and whether the entry still holds.

    ``status`` is ``no_entry``, ``no_batch``, ``stale`` if any figure differs, else ``ok``. Reads the whole
    lake table, as an audit; loads tell stale entries by their files.
    """
    both = entries.join(batch_figures(history, date_column, id_column, "lake"), "run_date", "full")
    same = F.lit(True)
    for figure in ("rows", "mark_date", "mark_id"):
        same = same & F.col(f"recorded_{figure}").eqNullSafe(F.col(f"lake_{figure}"))
    status = F.when(F.col("recorded_rows").isNull(), "no_entry").when(F.col("lake_rows").isNull(), "no_batch").when(~same, "stale").otherwise("ok")
    return both.withColumn("status", status)
