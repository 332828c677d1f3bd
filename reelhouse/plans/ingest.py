"""Loading source tables into the lake: full, or incremental by date or by id.

The first load of a table copies every source row. Later loads take only
rows past the lake's high-water mark: the latest calendar day of a date
column (``by_date``), or the largest value of an id column (``by_id``). The
mark comes from the table's manifest (:mod:`reelhouse.sources.manifest`), and only
batches without a valid entry are read for it; the delta is a typed predicate, so a JDBC
source receives it as a pushed-down ``WHERE`` clause. Rerunning the newest
run date takes the mark from earlier batches only and replaces just
that partition.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.columns import run_date as run_date_col
from reelhouse.sources import lake
from reelhouse.sources.manifest import batch_files, mark_columns, record_batch, trusted_entries
from reelhouse.sources.tables import SOURCE_TABLES, read_source

log = logging.getLogger("reelhouse.ingest")

BY_DATE = "by_date"
BY_ID = "by_id"
FULL = "full"
STRATEGIES = (BY_DATE, BY_ID, FULL)
DEFAULT_DATE_COLUMN = "last_update"
# Tables whose rows carry their date in another column.
DATE_COLUMNS = {"payments": "payment_date"}


@dataclass(frozen=True)
class Load:
    """How a table is loaded each day: by date or by id, and by which column."""

    strategy: str = BY_DATE
    column: str = DEFAULT_DATE_COLUMN


DAILY_LOADS = {name: Load(column=DATE_COLUMNS.get(name, DEFAULT_DATE_COLUMN)) for name in SOURCE_TABLES}


@dataclass(frozen=True)
class IngestResult:
    table: str
    run_date: dt.date
    strategy: str
    mark: object
    rows_written: int

    @property
    def wrote(self) -> bool:
        return self.rows_written > 0


def high_water_mark(df: DataFrame, column: str, strategy: str):
    """Latest calendar day (``by_date``) or largest value (``by_id``) of a column.

    NULLs are ignored; an empty table or an all-NULL column gives None.
    One global aggregate with map-side partial results; one scalar returns.
    """
    if strategy == BY_DATE:
        expr = F.max(F.to_date(F.col(column)))
    elif strategy == BY_ID:
        expr = F.max(F.col(column))
    else:
        raise ValueError(f"unknown load strategy: {strategy!r}")
    return df.agg(expr.alias("mark")).first()["mark"]


def known_mark(spark: SparkSession, existing: DataFrame, path: str, files: Mapping[dt.date, str], before: dt.date, column: str, strategy: str):
    """The high-water mark of the batches before a run date: from their manifest entries, else from the batch itself."""
    entries = trusted_entries(spark, path, files)
    parse = dt.date.fromisoformat if strategy == BY_DATE else int
    earlier = [day for day in files if day < before]
    marks = [parse(entries[day][column]) for day in earlier if column in entries.get(day, {})]
    unknown = [day for day in earlier if column not in entries.get(day, {})]
    if unknown:
        marks.append(high_water_mark(existing.where(run_date_col().isin(unknown)), column, strategy))
    return max((m for m in marks if m is not None), default=None)


def rows_after(source: DataFrame, column: str, strategy: str, mark, lookback_days: int = 0) -> DataFrame:
    """Source rows strictly past the mark; NULL never qualifies.

    ``lookback_days`` lowers a date mark so that rows that reached the source
    late on already-loaded days are loaded again (readers keep the newest
    version per key).
    """
    if mark is None:
        return source
    if strategy == BY_DATE:
        if lookback_days < 0:
            raise ValueError("lookback_days must not be negative")
        bound = mark - dt.timedelta(days=lookback_days)
        return source.where(F.to_date(F.col(column)) > F.lit(bound))
    if strategy == BY_ID:
        return source.where(F.col(column) > F.lit(mark))
    raise ValueError(f"unknown load strategy: {strategy!r}")


def ingest(spark: SparkSession, source: DataFrame, lake_path: str, run_date: dt.date,
           strategy: str | None = None, column: str | None = None, lookback_days: int = 0,
           table: str = "") -> IngestResult:
    """Load one source table into its lake folder as the run date's partition.

    ``strategy`` is ``by_date`` (default when the lake table exists),
    ``by_id`` (needs ``column``) or ``full``. A missing or empty lake table
    means a first, full load, as does a mark that is NULL. An unknown
    strategy, or a run date older than the newest partition, raises before
    anything is written; that also holds for full loads. The source is read once. An empty delta
    writes nothing, and on a rerun empties the day's earlier batch.
    """
    if isinstance(run_date, dt.datetime) or not isinstance(run_date, dt.date):
        raise TypeError(f"run_date must be a datetime.date, got {run_date!r}")
    if strategy is not None and strategy not in STRATEGIES:
        raise ValueError(f"unknown load strategy: {strategy!r}")
    if strategy == BY_ID and not column:
        raise ValueError("a by_id load needs the id column")

    existing = lake.open_lake_table(spark, lake_path)
    files = batch_files(existing) if existing is not None else {}
    batches = sorted(files)
    if batches and run_date < batches[-1]:
        raise ValueError(f"run date {run_date} is older than the newest lake batch {batches[-1]}")
    mark = None
    chosen = FULL
    if batches and strategy != FULL:
        chosen = strategy or BY_DATE
        column = column or DEFAULT_DATE_COLUMN
        mark = known_mark(spark, existing, lake_path, files, run_date, column, chosen)
    delta = rows_after(source, column, chosen, mark, lookback_days) if mark is not None else source

    result = lake.write_batch(delta, lake_path, run_date, replaces=run_date in batches, marks=mark_columns(source.schema))
    if result.rows_written:
        record_batch(spark, lake_path, run_date, result.rows_written, result.marks)
    log.info("ingest %s for %s (%s, mark %s): %d rows written",
             table or lake_path, run_date, chosen, mark, result.rows_written)
    return IngestResult(table, run_date, chosen, mark, result.rows_written)


def ingest_all(spark: SparkSession, source_root: str, lake_root: str, run_date: dt.date,
               names=SOURCE_TABLES) -> DataFrame:
    """Full load of every source table into ``<lake_root>/<name>``.

    Tables load one after another; each write is independent, so a failure
    leaves the tables already written readable. Returns one row per table:
    ``table_name, rows_written`` (counted from each write).
    """
    report = []
    for name in names:
        res = ingest(spark, read_source(spark, source_root, name), f"{lake_root}/{name}",
                     run_date, strategy=FULL, table=name)
        report.append((name.lower(), res.rows_written))
    return spark.createDataFrame(report, "table_name string, rows_written bigint")


def ingest_changes(spark: SparkSession, sources: Mapping[str, DataFrame], lake_root: str, run_date: dt.date,
                   loads: Mapping[str, Load] = DAILY_LOADS) -> DataFrame:
    """Load what changed in every source table since its last batch: ``table_name, rows_written``.

    ``sources`` maps names to DataFrames from any reader: files
    (``Tables.from_folder``) or a database (``jdbc.database_tables``). Each table has
    its own strategy and column in ``loads``.
    """
    report = []
    for name, load in loads.items():
        done = ingest(spark, sources[name], f"{lake_root}/{name}", run_date, load.strategy, load.column, table=name)
        report.append((name, done.rows_written))
    return spark.createDataFrame(report, "table_name string, rows_written bigint")


def lake_tables(spark: SparkSession, lake_root: str, as_of: dt.date | None = None,
                names=SOURCE_TABLES):
    """The source tables as held in the lake: newest version per key.

    Batches after ``as_of`` are ignored (for rebuilding a past day). Tables
    without any batch are left out.
    """
    from reelhouse.sources.tables import PRIMARY_KEYS, Tables

    frames = {}
    for name in names:
        df = lake.open_lake_table(spark, f"{lake_root}/{name}")
        if df is not None:
            updated = DATE_COLUMNS.get(name, DEFAULT_DATE_COLUMN)
            frames[name] = lake.latest_versions(df, PRIMARY_KEYS[name], updated, as_of)
    return Tables.from_frames(frames)
