"""The previous or next row of each key, balanced when one key holds a large share of rows.

A plain ``lag`` or ``lead`` over ``Window.partitionBy(key)`` sends every row
of a key to one task, and the rental chain's house account alone holds about a
tenth of all rentals. These run over sorted ranges instead (see
:mod:`reelhouse.operators.scans`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.scans import running


def _neighbour_in_key(df: DataFrame, key: str, order: list[str], carry: list[str], prefix: str, backward: bool) -> DataFrame:
    near = running(df.withColumn("_row", F.struct(*carry)), key, order, {"_near": ("last", "_row")}, backward)
    return near.withColumns({f"{prefix}{c}": F.col("_near")[c] for c in carry}).drop("_row", "_near")


def previous_in_key(df: DataFrame, key: str, order: list[str], carry: list[str], prefix: str = "previous_") -> DataFrame:
    """Attach the previous row's ``carry`` columns within each ``key``.

    Rows are ordered by ``order`` (ties must be broken by the last column).
    The first row of a key, and rows with a NULL key, get NULLs.
    """
    return _neighbour_in_key(df, key, order, carry, prefix, backward=False)


def next_in_key(df: DataFrame, key: str, order: list[str], carry: list[str], prefix: str = "next_") -> DataFrame:
    """Attach the next row's ``carry`` columns within each ``key``; see
    :func:`previous_in_key`. The last row of a key gets NULLs."""
    return _neighbour_in_key(df, key, order, carry, prefix, backward=True)
