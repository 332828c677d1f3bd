"""Running values over each key's rows, however many rows one key holds.

A window over ``partitionBy(key)`` gives all rows of a key to one task, and the
house account alone holds a tenth of all rentals. Here rows are sorted by key
and order and cut into ranges of about equal size. Windows run inside a range,
and a key that goes on in the next range takes along what came before.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.session import written


def _last(c):
    return F.last(c, ignorenulls=True)


OVER = {"sum": F.sum, "max": F.max, "last": _last}


def running(df: DataFrame, key: str, order: Sequence[str], values: Mapping[str, tuple[str, str]], backward: bool = False) -> DataFrame:
    """Add to each row what a ``sum``, ``max`` or ``last`` of a column gives over the key's earlier rows.

    ``values`` maps new columns to (how, column), such as
    ``{"before": ("sum", "amount")}``; the row itself doesn't count. ``backward`` takes the later rows
    instead, so that ``last`` is the next one. NULLs are skipped; where nothing came before, a sum is 0 and
    the others are NULL, as for all rows with a NULL key. ``order`` must tell all rows of a key apart.

    Plan: one exchange by range, written to the shared folder so that every reader sees the same
    ranges, then one by (range, key) for the windows. A key crosses a border only as the first or last of a
    range, so at most two rows a range are carried over and broadcast.
    """
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = written(df.where(F.col(key).isNotNull()).repartitionByRange(ranges, key, *order)
                     .withColumn("_range", F.spark_partition_id()), "ranges")
    ends = placed.groupBy("_range").agg(F.array_distinct(F.array(F.min(key), F.max(key))).alias("_ends"))
    crossing = ends.select(F.explode("_ends").alias(key)).groupBy(key).agg(F.count("*").alias("_n")).where("_n > 1").select(key)
    sort = F.desc if backward else F.asc

    def whole(how: str, column: str):
        if how != "last":
            return OVER[how](column)
        found = F.when(F.col(column).isNotNull(), F.struct(*order, F.col(column).alias("_value")))
        return (F.min if backward else F.max)(found)["_value"]

    totals = placed.join(F.broadcast(crossing), key, "left_semi").groupBy(key, "_range").agg(
        *[whole(how, c).alias(f"_{name}") for name, (how, c) in values.items()])
    earlier = Window.partitionBy(key).orderBy(sort("_range")).rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(key, "_range", *[OVER[how](f"_{name}").over(earlier).alias(f"_{name}") for name, (how, _) in values.items()])

    def joined(name: str, how: str):
        if how == "sum":
            return F.coalesce(name, F.lit(0)) + F.coalesce(f"_{name}", F.lit(0))
        return F.greatest(name, f"_{name}") if how == "max" else F.coalesce(name, f"_{name}")

    before = Window.partitionBy("_range", key).orderBy(*map(sort, order)).rowsBetween(Window.unboundedPreceding, -1)
    inside = placed.withColumns({name: OVER[how](c).over(before) for name, (how, c) in values.items()})
    found = inside.join(F.broadcast(carried), ["_range", key], "left").select(
        *df.columns, *[joined(name, how).alias(name) for name, (how, _) in values.items()])
    keyless = df.where(F.col(key).isNull()).withColumns(
        {name: F.lit(0 if how == "sum" else None).cast(found.schema[name].dataType) for name, (how, _) in values.items()})
    return found.unionByName(keyless)
