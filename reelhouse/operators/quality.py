"""Data-quality operators: referential checks, rule tagging, profiles, schemas."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def key_match_counts(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """One row: child rows, rows with a NULL key, rows whose key has no parent.

    The child is first counted per key value (map-side combined, so a hot
    key is one partial row per task), then meets the parent's distinct keys.
    """
    per_key = child.groupBy(F.col(column).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    keys = parent.select(F.col(parent_column).alias("_k")).distinct().withColumn("_hit", F.lit(True))
    joined = per_key.join(keys, "_k", "left")
    return joined.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_n"))), F.lit(0)).alias("null_keys"),
        F.coalesce(F.sum(F.when(F.col("_k").isNotNull() & F.col("_hit").isNull(), F.col("_n"))),
                   F.lit(0)).alias("unmatched"))


def first_failing(rules: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first rule whose condition holds, else NULL.

    ``rules`` are (reason, failure condition) pairs in check order; a
    condition that is NULL does not fail.
    """
    out = F.lit(None).cast("string")
    for reason, failed in reversed(list(rules)):
        out = F.when(F.coalesce(failed, F.lit(False)), F.lit(reason)).otherwise(out)
    return out


def column_profile(df: DataFrame, table: str) -> DataFrame:
    """Rows, NULLs and exact distinct non-NULL values of every column.

    One aggregation pass over the table; the per-column results are then
    unpivoted into one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        aggs.append(F.count(F.col(c)).alias(f"_nn{i}"))
        aggs.append(F.countDistinct(F.col(c)).alias(f"_d{i}"))
    wide = df.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_nn{i}").alias("nn"), F.col(f"_d{i}").alias("d"))
        for i, c in enumerate(df.columns)])
    return wide.select("_rows", F.explode(entries).alias("e")).select(
        F.lit(table).alias("table_name"), F.col("e.column_name").alias("column_name"),
        F.col("_rows").alias("rows"), (F.col("_rows") - F.col("e.nn")).alias("nulls"),
        F.col("e.d").alias("distinct_values"))


def schema_check_rows(table: str, expected: StructType, found: StructType) -> list[tuple]:
    """(table, column, expected type, found type, ok) per declared or extra column.

    Names compare case-insensitively; types are Spark type names in lower
    case. A missing column has found type NULL; an extra column has
    expected type NULL. Both are not ok.
    """
    seen = {f.name.lower(): f.dataType.simpleString() for f in found.fields}
    rows = []
    for f in expected.fields:
        want = f.dataType.simpleString()
        got = seen.get(f.name.lower())
        rows.append((table, f.name, want, got, got == want))
    declared = {f.name.lower() for f in expected.fields}
    for f in found.fields:
        if f.name.lower() not in declared:
            rows.append((table, f.name, None, f.dataType.simpleString(), False))
    return rows


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)

