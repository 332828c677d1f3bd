"""Reading source tables from the operational database over JDBC.

A single JDBC connection reads a large table serially. Given a numeric split
column, the read is cut into slices that executors fetch in parallel. Spark
puts NULL split values in the first slice and values outside the bounds in
the edge slices, so every row is read exactly once whatever the bounds are;
bounds only balance the slices. Incremental loads filter the returned
DataFrame with typed predicates (see :mod:`reelhouse.plans.ingest`), which
Spark sends to the database as the query's ``WHERE`` clause.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from reelhouse.sources.tables import PRIMARY_KEYS, Tables

DEFAULT_FETCH_SIZE = 1000


def _reader(spark: SparkSession, url: str, options: Mapping[str, str] | None, fetch_size: int):
    reader = (spark.read.format("jdbc").option("url", url).option("fetchsize", str(fetch_size))
              .option("preferTimestampNTZ", "true"))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader


def split_bounds(spark: SparkSession, url: str, table: str, column: str,
                 options: Mapping[str, str] | None = None) -> tuple:
    """Smallest and largest value of ``column``, from one aggregate the database runs."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) split_bounds"
    row = _reader(spark, url, options, DEFAULT_FETCH_SIZE).option("dbtable", query).load().first()
    return row[0], row[1]


def read_jdbc(spark: SparkSession, url: str, table: str, options: Mapping[str, str] | None = None,
              split_column: str | None = None, slices: int = 1, bounds: tuple | None = None,
              fetch_size: int = DEFAULT_FETCH_SIZE) -> DataFrame:
    """Read ``table`` over JDBC, in ``slices`` parallel ranges of ``split_column``.

    ``options`` carries the driver class, user and password. Without
    ``bounds`` they are fetched with :func:`split_bounds`. An empty table,
    or ``slices`` of 1, is read over one connection.
    """
    reader = _reader(spark, url, options, fetch_size).option("dbtable", table)
    if split_column and slices > 1:
        lo, hi = bounds if bounds is not None else split_bounds(spark, url, table, split_column, options)
        if lo is not None and hi is not None:
            reader = (reader.option("partitionColumn", split_column)
                      .option("lowerBound", str(lo)).option("upperBound", str(hi))
                      .option("numPartitions", str(slices)))
    return reader.load()


def database_tables(spark: SparkSession, url: str, names: Iterable[str], options: Mapping[str, str] | None = None,
                    slices: int = 1, split_columns: Mapping[str, str] = PRIMARY_KEYS) -> Tables:
    """The named tables of a database, opened when first used; filters on them run in the database.

    With several ``slices``, each table is read in parallel ranges of its column in ``split_columns``; one without is read over one connection.
    """
    return Tables(lambda name: read_jdbc(spark, url, name, options, split_columns.get(name), slices), names)
