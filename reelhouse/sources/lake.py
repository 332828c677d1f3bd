"""The Parquet lake: one folder per source table, one partition per run date.

A lake table holds every batch ever ingested, stamped with the run date in
``exec_year``, ``exec_month`` and ``exec_day`` and partitioned by them. Writes
replace only the run date's partition, so history survives every load and a
rerun of a day is repeatable.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.columns import run_date as run_date_col
from reelhouse.operators.versions import latest_by

RUN_DATE_COLUMNS: tuple[str, str, str] = ("exec_year", "exec_month", "exec_day")

# Errors that mean "no lake table yet": a missing folder, or a folder left by
# a write that produced no files.
_FIRST_LOAD_ERRORS = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def stamp_run_date(df: DataFrame, run_date: dt.date) -> DataFrame:
    """Add the constant run-date columns; filters nothing."""
    _require_date(run_date)
    return df.withColumns({
        "exec_year": F.lit(run_date.year),
        "exec_month": F.lit(run_date.month),
        "exec_day": F.lit(run_date.day),
    })


def _require_date(value) -> None:
    if isinstance(value, dt.datetime) or not isinstance(value, dt.date):
        raise TypeError(f"a run date must be a datetime.date without time, got {value!r}")


def open_lake_table(spark: SparkSession, path: str) -> DataFrame | None:
    """Open a lake table, or return None when it does not exist or is empty."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if any(code in str(err) for code in _FIRST_LOAD_ERRORS):
            return None
        raise


def restrict_run_dates(df: DataFrame, as_of: dt.date | None = None,
                       before: dt.date | None = None) -> DataFrame:
    """Keep batches with run date on or before ``as_of`` / strictly before ``before``.

    The predicates touch partition columns only, so Spark prunes whole
    partition folders instead of reading them.
    """
    if as_of is not None:
        df = df.where(run_date_col() <= F.lit(as_of))
    if before is not None:
        df = df.where(run_date_col() < F.lit(before))
    return df


def read_as_of(df: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """The lake table as it stood on ``as_of``, without run-date columns."""
    return restrict_run_dates(df, as_of=as_of).drop(*RUN_DATE_COLUMNS)


def latest_versions(df: DataFrame, key: str, updated: str | None = "last_update",
                    as_of: dt.date | None = None) -> DataFrame:
    """Newest ingested version of each key, run-date columns dropped.

    Newest means greatest ``updated`` (NULL oldest), then latest run date;
    rows still tied are whole repeats. Computed as an aggregate, so the
    many versions of a busy key are combined map-side.
    """
    df = restrict_run_dates(df, as_of=as_of)
    order = ([updated] if updated else []) + list(RUN_DATE_COLUMNS)
    return latest_by(df, key, order).drop(*RUN_DATE_COLUMNS)


def batch_run_dates(df: DataFrame) -> list[dt.date]:
    """Run dates that have rows in a lake table; reads partition columns only."""
    return sorted(dt.date(*r) for r in df.select(*RUN_DATE_COLUMNS).distinct().collect())


@dataclass(frozen=True)
class WriteResult:
    """Outcome of one observed write."""

    rows_written: int
    partitions: tuple = ()
    marks: dict = field(default_factory=dict)


def write_batch(df: DataFrame, path: str, run_date: dt.date, replaces: bool = False, marks: Mapping[str, Column] | None = None) -> WriteResult:
    """Write one stamped batch as the run date's partition of a lake table.

    Only the run date's partition is replaced (dynamic partition overwrite);
    every other batch stays. The row count comes from the write itself, which
    is the only time the source is read. No rows leave no partition; with
    ``replaces`` the batch that an earlier run of the day wrote is emptied then.
    ``marks`` are further aggregates to take from the write.
    """
    stamped = stamp_run_date(df, run_date)
    obs = Observation(f"lake_batch_{uuid.uuid4().hex[:8]}")
    marks = marks or {}
    (stamped.observe(obs, F.count(F.lit(1)).alias("rows"), *[mark.alias(f"mark_{c}") for c, mark in marks.items()])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*RUN_DATE_COLUMNS)
        .parquet(path))
    metrics = obs.get
    rows = int(metrics["rows"])
    if replaces and not rows:
        day = "/".join(f"{c}={v}" for c, v in zip(RUN_DATE_COLUMNS, (run_date.year, run_date.month, run_date.day)))
        df.limit(0).write.mode("overwrite").parquet(f"{path}/{day}")
    return WriteResult(rows, (run_date,), {c: metrics[f"mark_{c}"] for c in marks})


def rewrite_partitions(df: DataFrame, path: str) -> WriteResult:
    """Replace every run-date partition present in ``df`` at ``path``.

    ``df`` must not read from ``path`` (cut its lineage first); partitions
    absent from ``df`` are left untouched. The rebalance hint gathers each
    partition's rows into few files, while adaptive execution still splits
    an oversized batch over several tasks.
    """
    obs = Observation(f"lake_rewrite_{uuid.uuid4().hex[:8]}")
    (df.hint("rebalance", *RUN_DATE_COLUMNS).observe(obs, F.count(F.lit(1)).alias("rows"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*RUN_DATE_COLUMNS)
        .parquet(path))
    return WriteResult(int(obs.get["rows"]))
