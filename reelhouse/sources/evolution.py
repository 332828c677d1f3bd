"""Lake tables whose source gains, loses and widens columns over time.

Each load compares the source with the columns that the lake table has had so
far. Their widest types are recorded in ``<table>/_columns``, and the whole
table is read with them: Spark's Parquet reader widens the values of older batches and
gives NULL for columns that a batch lacks. Batches stay as they were written.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, ByteType, DataType, DateType, DecimalType, DoubleType, FloatType, IntegerType, LongType, ShortType,
                               StructField, StructType, TimestampNTZType)

from reelhouse.plans.ingest import IngestResult, ingest
from reelhouse.sources.lake import RUN_DATE_COLUMNS, open_lake_table

CHANGES = "column_name string, change string, lake_type string, source_type string"
# What a narrower type may become without losing a value, as the Parquet reader widens it too.
WIDER = {ByteType: (ShortType, IntegerType, LongType), ShortType: (IntegerType, LongType), IntegerType: (LongType, DoubleType),
         FloatType: (DoubleType,), DateType: (TimestampNTZType,)}


class NoWiderType(ValueError):
    """A column's old and new type have no common type that holds the values of both."""


def holds(wide: DataType, narrow: DataType) -> bool:
    """Whether every value of ``narrow`` can be read as ``wide``."""
    if isinstance(wide, ArrayType) and isinstance(narrow, ArrayType):
        return holds(wide.elementType, narrow.elementType)
    if isinstance(wide, DecimalType) and isinstance(narrow, DecimalType):
        return wide.scale >= narrow.scale and wide.precision - wide.scale >= narrow.precision - narrow.scale
    return wide == narrow or type(wide) in WIDER.get(type(narrow), ())


def wider(name: str, old: DataType, new: DataType) -> DataType:
    """The type of a column that holds what both types hold."""
    if holds(old, new):
        return old
    if holds(new, old):
        return new
    if isinstance(old, DecimalType) and isinstance(new, DecimalType):
        scale = max(old.scale, new.scale)
        digits = max(old.precision - old.scale, new.precision - new.scale) + scale
        if digits <= 38:
            return DecimalType(digits, scale)
    raise NoWiderType(f"{name}: the lake holds {old.simpleString()}, the source now has {new.simpleString()}")


def lake_columns(spark: SparkSession, path: str) -> StructType | None:
    """Every column that any batch of the table has, in its widest type; None without a table."""
    recorded = open_lake_table(spark, f"{path}/_columns")
    if recorded is not None:
        return StructType.fromJson(json.loads(recorded.agg(F.max_by("columns", "version")).first()[0]))
    table = open_lake_table(spark, path)
    return None if table is None else table.drop(*RUN_DATE_COLUMNS).schema


def compare_columns(lake: StructType, source: StructType) -> tuple[StructType, list[tuple]]:
    """The lake's columns after a load from ``source``, and what differs; order and case of names don't count."""
    arriving = {f.name.lower(): f for f in source.fields}
    fields, changes = [], []
    for f in lake.fields:
        new = arriving.pop(f.name.lower(), None)
        kind = wider(f.name, f.dataType, new.dataType) if new else f.dataType
        fields.append(StructField(f.name, kind))
        if new is None:
            changes.append((f.name, "lost", f.dataType.simpleString(), None))
        elif kind != f.dataType:
            changes.append((f.name, "widened", f.dataType.simpleString(), new.dataType.simpleString()))
    for f in arriving.values():
        fields.append(StructField(f.name, f.dataType))
        changes.append((f.name, "added", None, f.dataType.simpleString()))
    return StructType(fields), changes


def ingest_evolving(spark: SparkSession, source: DataFrame, path: str, run_date: dt.date, **load) -> tuple[IngestResult, DataFrame]:
    """Load a source table whose columns may have changed since its last batch.

    Takes what :func:`reelhouse.plans.ingest.ingest` takes. Also returns the
    changes: ``column_name, change, lake_type, source_type``, change being
    added, lost or widened. A change that no wider type can hold raises
    :class:`NoWiderType` before anything is written.
    """
    known = lake_columns(spark, path)
    columns, changes = compare_columns(known, source.schema) if known else (source.schema, [])
    names = {f.name.lower(): f.name for f in columns.fields}
    if known is None or changes:
        recorded = open_lake_table(spark, f"{path}/_columns")
        version = 1 if recorded is None else recorded.agg(F.max("version")).first()[0] + 1
        spark.createDataFrame([(version, columns.json())], "version int, columns string").coalesce(1).write.mode("append").parquet(f"{path}/_columns")
    done = ingest(spark, source.toDF(*[names[c.lower()] for c in source.columns]), path, run_date, **load)
    return done, spark.createDataFrame(changes, CHANGES)


def read_evolved(spark: SparkSession, path: str) -> DataFrame:
    """The whole lake table with every column that any batch has, in its widest type."""
    return spark.read.schema(lake_columns(spark, path)).parquet(path)
