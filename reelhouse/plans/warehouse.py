"""Publishing the star schema as catalog tables, safely repeatable.

Every daily write replaces exactly its partition with a static-partition
``INSERT OVERWRITE``, so rerunning a day (after a failure part-way through the
six writes, or to restate it) leaves the warehouse as one clean run would,
and never touches other days. Row counts come from the writes themselves
through ``observe``; no model is evaluated twice.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.quality import column_profile, union_all
from reelhouse.plans import star

# Warehouse tables, in the order a daily build writes them, with the
# columns each is partitioned by.
WAREHOUSE_TABLES: dict[str, tuple[str, ...]] = {
    "dim_movie": ("last_update",),
    "dim_customer": ("update_date",),
    "dim_date": (),
    "dim_staff": ("update_date",),
    "dim_store": ("update_date",),
    "sales": ("rental_year", "rental_month", "rental_day"),
}

# The same tables as the former warehouse partitioned them: dimensions by the
# time of the change, to the microsecond.
ORIGINAL_TABLES: dict[str, tuple[str, ...]] = WAREHOUSE_TABLES | dict.fromkeys(
    ("dim_movie", "dim_customer", "dim_staff", "dim_store"), ("last_update",))

REPORT_SCHEMA = "table_name string, rows_written bigint"


@dataclass(frozen=True)
class Published:
    table: str
    rows_written: int


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _literal(value) -> str:
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, (int,)):
        return str(value)
    raise TypeError(f"unsupported partition value {value!r}")


def create_table(spark: SparkSession, table: str, schema, partition_by: Sequence[str] = (),
                 using: str = "parquet") -> None:
    """Create a catalog table from a model's schema if it is absent.

    Partition columns go last, as Spark stores them; inserts select the
    table's own column order.
    """
    fields = [f for f in schema.fields if f.name not in partition_by]
    fields += [schema[p] for p in partition_by]
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    parts = f" PARTITIONED BY ({', '.join(f'`{p}`' for p in partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(table)} ({cols}) USING {using}{parts}")


def create_warehouse(spark: SparkSession, database: str, location: str | None, schemas: Mapping[str, object],
                     using: str = "parquet", layout: Mapping[str, Sequence[str]] = WAREHOUSE_TABLES) -> None:
    """Create the warehouse database and its tables if absent."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
    for name, partition_by in layout.items():
        create_table(spark, f"{database}.{name}", schemas[name], partition_by, using)


def _observed_view(df: DataFrame, label: str) -> tuple[str, Observation]:
    obs = Observation(f"{label}_{uuid.uuid4().hex[:8]}")
    view = f"_publish_{uuid.uuid4().hex}"
    df.observe(obs, F.count(F.lit(1)).alias("rows")).createOrReplaceTempView(view)
    return view, obs


def publish_partition(spark: SparkSession, df: DataFrame, table: str,
                      partition: Mapping[str, object]) -> Published:
    """Replace exactly one partition of ``table`` with ``df``.

    ``df`` must hold only that partition's rows. An empty ``df`` empties the
    partition, so a rerun of a day with fewer rows leaves no stale ones.
    """
    columns = [c for c in spark.table(table).columns if c not in partition]
    view, obs = _observed_view(df.select(*columns), table)
    spec = ", ".join(f"`{k}` = {_literal(v)}" for k, v in partition.items())
    cols = ", ".join(f"`{c}`" for c in columns)
    try:
        spark.sql(f"INSERT OVERWRITE TABLE {_quote(table)} PARTITION ({spec}) SELECT {cols} FROM {view}")
    finally:
        spark.catalog.dropTempView(view)
    return Published(table, int(obs.get["rows"]))


def publish_whole(spark: SparkSession, df: DataFrame, table: str) -> Published:
    """Overwrite an unpartitioned table with ``df``."""
    columns = spark.table(table).columns
    view, obs = _observed_view(df.select(*columns), table)
    cols = ", ".join(f"`{c}`" for c in columns)
    try:
        spark.sql(f"INSERT OVERWRITE TABLE {_quote(table)} SELECT {cols} FROM {view}")
    finally:
        spark.catalog.dropTempView(view)
    return Published(table, int(obs.get["rows"]))


def append(spark: SparkSession, df: DataFrame, table: str) -> Published:
    """Append ``df`` to ``table``: the legacy, non-repeatable write mode."""
    obs = Observation(f"append_{uuid.uuid4().hex[:8]}")
    df.select(*spark.table(table).columns).observe(obs, F.count(F.lit(1)).alias("rows")) \
        .write.insertInto(table, overwrite=False)
    return Published(table, int(obs.get["rows"]))


def table_partitions(spark: SparkSession, table: str) -> list[dict[str, str]]:
    """Partition values of a catalog table, as strings (metadata only)."""
    out = []
    for row in spark.sql(f"SHOW PARTITIONS {_quote(table)}").collect():
        out.append({k: unquote(v) for k, v in (seg.split("=", 1) for seg in row[0].split("/"))})
    return out


def publish_range(spark: SparkSession, df: DataFrame, table: str,
                  partition_by: Sequence[str], in_range) -> Published:
    """Replace every partition of ``table`` selected by ``in_range``.

    Partitions holding new rows are replaced (dynamic overwrite); those in
    the range that received none are dropped, so the range afterwards holds
    exactly ``df``. ``in_range`` maps a partition spec (strings) to bool.
    """
    columns = spark.table(table).columns
    obs = Observation(f"range_{uuid.uuid4().hex[:8]}")
    written_key = F.array(*[F.col(p).cast("string") for p in partition_by])
    observed = df.select(*columns).hint("rebalance", *partition_by).observe(
        obs, F.count(F.lit(1)).alias("rows"), F.collect_set(written_key).alias("parts"))
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        observed.write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(key, before)
    metrics = obs.get
    written = {tuple(p) for p in metrics["parts"]}
    for spec in table_partitions(spark, table):
        values = tuple(spec[p] for p in partition_by)
        if values not in written and in_range(spec):
            cond = ", ".join(f"`{p}` = '{spec[p]}'" for p in partition_by)
            spark.sql(f"ALTER TABLE {_quote(table)} DROP IF EXISTS PARTITION ({cond})")
    return Published(table, int(metrics["rows"]))


def day_models(spark: SparkSession, tables, first: dt.date, last: dt.date | None = None,
               compat: bool = False) -> dict[str, DataFrame]:
    """The six warehouse models for a day range, keyed by table name; ``compat`` gives the former warehouse's columns and values."""
    last = first if last is None else last
    return {
        "dim_movie": star.dim_movie(tables, first, last, compat),
        "dim_customer": star.dim_customer(tables, first, last, compat),
        "dim_date": star.calendar(spark, last, compat=compat),
        "dim_staff": star.dim_staff(tables, first, last, compat),
        "dim_store": star.dim_store(tables, first, last, compat),
        "sales": star.sales_fact(tables, first, last, compat),
    }


def _require_day(run_date) -> None:
    if isinstance(run_date, dt.datetime) or not isinstance(run_date, dt.date):
        raise TypeError(f"the run date must be a datetime.date without a time of day, got {run_date!r}")


def _day_partition(table: str, run_date: dt.date) -> dict[str, object]:
    if table == "sales":
        return {"rental_year": run_date.year, "rental_month": run_date.month, "rental_day": run_date.day}
    return {WAREHOUSE_TABLES[table][0]: run_date}


def build_warehouse_day(spark: SparkSession, tables, database: str, run_date: dt.date,
                        location: str | None = None, only: Sequence[str] | None = None) -> DataFrame:
    """Build and publish the five dimensions and the sales fact for one day.

    Creates the database and tables when absent, replaces only the run
    date's partition of each partitioned table and overwrites ``dim_date``.
    ``only`` limits the build to some tables, for resuming a stopped run.
    Returns one row per table written: ``table_name, rows_written``.
    """
    _require_day(run_date)
    models = day_models(spark, tables, run_date)
    create_warehouse(spark, database, location, {k: v.schema for k, v in models.items()})
    report = []
    for name in WAREHOUSE_TABLES:
        if only is not None and name not in only:
            continue
        target = f"{database}.{name}"
        if WAREHOUSE_TABLES[name]:
            done = publish_partition(spark, models[name], target, _day_partition(name, run_date))
        else:
            done = publish_whole(spark, models[name], target)
        report.append((name, done.rows_written))
    return spark.createDataFrame(report, REPORT_SCHEMA)


def _range_filter(table: str, first: dt.date, last: dt.date, layout: Mapping[str, Sequence[str]] = WAREHOUSE_TABLES):
    def in_range(spec: Mapping[str, str]) -> bool:
        if table == "sales":
            day = dt.date(int(spec["rental_year"]), int(spec["rental_month"]), int(spec["rental_day"]))
        else:
            value = spec[layout[table][0]]
            if value in ("__HIVE_DEFAULT_PARTITION__", "null"):
                return False
            day = dt.date.fromisoformat(value[:10])
        return first <= day <= last
    return in_range


def build_warehouse_range(spark: SparkSession, tables, database: str, first: dt.date, last: dt.date,
                          location: str | None = None) -> DataFrame:
    """Backfill the warehouse over run dates ``[first, last]`` in one job.

    Each model is computed once over the whole range (one scan per source,
    not one per day) and written with dynamic partition overwrite; range
    partitions that no longer hold rows are dropped. Equals running the
    daily build for every date of the range. Returns rows per table and
    partition date, read back from the published tables.
    """
    _require_day(first)
    _require_day(last)
    if last < first:
        raise ValueError("last run date precedes the first")
    models = day_models(spark, tables, first, last)
    create_warehouse(spark, database, location, {k: v.schema for k, v in models.items()})
    for name, partition_by in WAREHOUSE_TABLES.items():
        target = f"{database}.{name}"
        if partition_by:
            publish_range(spark, models[name], target, partition_by, _range_filter(name, first, last))
        else:
            publish_whole(spark, models[name], target)
    return range_report(spark, database, first, last)


def build_original_day(spark: SparkSession, tables, database: str, run_date: dt.date, location: str | None = None) -> None:
    """Publish one day's six tables as the former warehouse held them, so that its consumers keep working.

    Its dimensions have a partition for every moment at which a row changed. A
    rerun replaces those of the run date and drops the ones that no row has
    any more, so nothing is doubled and other days stay.
    """
    _require_day(run_date)
    models = day_models(spark, tables, run_date, compat=True)
    create_warehouse(spark, database, location, {k: v.schema for k, v in models.items()}, layout=ORIGINAL_TABLES)
    for name, partition_by in ORIGINAL_TABLES.items():
        if partition_by:
            publish_range(spark, models[name], f"{database}.{name}", partition_by, _range_filter(name, run_date, run_date, ORIGINAL_TABLES))
        else:
            publish_whole(spark, models[name], f"{database}.{name}")


def column_contents(spark: SparkSession, database: str, layout: Mapping[str, Sequence[str]] = WAREHOUSE_TABLES) -> DataFrame:
    """Type, values and distinct values of every column of the published tables, and whether it is a partition's."""
    parts = []
    for name, partition_by in layout.items():
        table = spark.table(f"{database}.{name}")
        types = F.create_map(*chain.from_iterable((F.lit(f.name), F.lit(f.dataType.simpleString())) for f in table.schema.fields))
        parts.append(column_profile(table, name).select(
            "table_name", "column_name", types[F.col("column_name")].alias("column_type"), F.col("column_name").isin(*partition_by).alias("is_partition"),
            (F.col("rows") - F.col("nulls")).alias("filled"), "distinct_values"))
    return union_all(parts)


def range_report(spark: SparkSession, database: str, first: dt.date, last: dt.date) -> DataFrame:
    """Rows per warehouse table and partition date within ``[first, last]``."""
    parts = []
    for name, partition_by in WAREHOUSE_TABLES.items():
        t = spark.table(f"{database}.{name}")
        if name == "sales":
            day = F.make_date("rental_year", "rental_month", "rental_day")
        elif partition_by:
            day = F.col(partition_by[0])
        else:
            parts.append(t.groupBy().agg(F.count(F.lit(1)).alias("rows"))
                         .select(F.lit(name).alias("table_name"), F.lit(None).cast("date").alias("part_date"), "rows"))
            continue
        parts.append(t.where(day.between(F.lit(first), F.lit(last)))
                     .groupBy(day.alias("part_date")).agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("table_name"), "part_date", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_counts(spark: SparkSession, database: str) -> DataFrame:
    """Row count of every warehouse table: ``table_name, rows``."""
    parts = [spark.table(f"{database}.{name}").groupBy()
             .agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name in WAREHOUSE_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
