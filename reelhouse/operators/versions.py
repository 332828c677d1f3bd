"""Versioned rows: newest version per key, validity ranges, as-of lookups.

The lake keeps every ingested version of a row. These operators answer the
three questions asked of such history, each as an aggregation or a scan over
sorted ranges so that no task ever holds all rows of one key:

* which version is current (``latest_by``),
* when was each version current (``validity_ranges``),
* which version was current at a given moment (``as_of_join``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.scans import running
from reelhouse.operators.windows import next_in_key


def latest_by(df: DataFrame, key: str | Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row greatest in ``order`` (NULL lowest).

    A ``max`` over a struct whose leading fields are the ``order`` columns,
    followed by the remaining columns. It is a plain aggregate, so Spark
    combines map-side and a hot key costs one partial row per task. Rows
    tied on every ``order`` column are decided by the remaining columns,
    which only matters when they differ.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in list(order) + rest])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col("_best")[c].alias(c) for c in df.columns if c not in keys]) \
        .select(*df.columns)


def validity_ranges(versions: DataFrame, key: str, since: str) -> DataFrame:
    """Add ``valid_from``, ``valid_to`` and ``is_current`` to unique versions.

    ``versions`` holds one row per (key, since). ``valid_to`` is the key's
    next greater ``since`` (NULL for the newest), so the intervals of a key
    neither overlap nor leave gaps.
    """
    linked = next_in_key(versions, key, [since], [since], prefix="_next_")
    return linked.withColumns({
        "valid_from": F.col(since),
        "valid_to": F.col(f"_next_{since}"),
        "is_current": F.col(f"_next_{since}").isNull(),
    }).drop(f"_next_{since}")


def as_of_join(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str, carry: Sequence[str]) -> DataFrame:
    """Attach to each left row the right row of its key current at ``left_ts``.

    "Current" means the greatest ``right_ts`` not later than ``left_ts``;
    ``right`` must be unique on (key, right_ts). Unmatched left rows, and
    rows with a NULL key or time, get NULLs. Every left row is kept.

    Plan: left and right rows are unioned into one time line per key, along
    which each left row takes the last right row before it.
    """
    payload = F.struct(F.col(right_ts).alias("_ts"), *carry)
    timed = F.col(left_ts).isNotNull()
    rows = left.select(F.when(timed, F.col(key)).alias("_k"), F.col(left_ts).alias("_t"), F.lit(1).alias("_tag"), F.struct(*left.columns).alias("_row"))
    current = right.where(F.col(key).isNotNull() & F.col(right_ts).isNotNull()).select(
        F.col(key).alias("_k"), F.col(right_ts).alias("_t"), F.lit(0).alias("_tag"), payload.alias("_v"))  # 0: at equal times the right row comes first
    line = running(current.unionByName(rows, allowMissingColumns=True), "_k", ["_t", "_tag"], {"_m": ("last", "_v")})
    return line.where("_tag = 1").select(*[F.col("_row")[c].alias(c) for c in left.columns],
                                         F.col("_m._ts").alias(f"{right_ts}_matched"), *[F.col("_m")[c].alias(c) for c in carry])
