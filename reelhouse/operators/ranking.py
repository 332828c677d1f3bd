"""Ranking inside groups without sending a whole group's rows to one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_within(df: DataFrame, group: str, value: str, out: str = "rank",
                descending: bool = True) -> DataFrame:
    """SQL ``rank()`` of ``value`` within ``group``: ties share, the next skips.

    Rows are first counted per distinct (group, value), with map-side
    partial aggregation. The ranking window then sees one row per distinct
    value, so a group with millions of rows but few distinct values (many
    customers with zero spend, say) stays small. A value's rank is one plus
    the number of rows with a better value, a running sum of the counts;
    the ranks join back on (group, value).
    """
    counts = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    order = F.col(value).desc() if descending else F.col(value).asc()
    before = Window.partitionBy(group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(group, value, (F.coalesce(F.sum("_n").over(before), F.lit(0)) + 1).cast("int").alias(out))
    return _join_null_safe(df, ranks, group, value)


def _join_null_safe(df: DataFrame, ranks: DataFrame, group: str, value: str) -> DataFrame:
    r = ranks.withColumnsRenamed({group: "_g", value: "_v"})
    cond = F.col(group).eqNullSafe(F.col("_g")) & F.col(value).eqNullSafe(F.col("_v"))
    return df.join(r, cond, "left").drop("_g", "_v")
