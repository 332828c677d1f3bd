"""Bounded samples of labelled rows, for fitting classifiers on the Spark driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F


def labelled_sample(rows: DataFrame, label: str, key: str, each: int, columns: list) -> list[Row]:
    """At most ``each`` rows of every non-null label, chosen by a hash of ``key``.

    Labels are counted first, over all rows, and the rate of each follows from
    its count, so a sample of a frequent label is as large as that of a rare
    one. The choice is the same in every run.
    """
    counts = {r[0]: r[1] for r in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    if not counts:
        return []
    spread = F.pmod(F.xxhash64(F.col(key)), F.lit(1 << 30))
    limit = F.coalesce(*[F.when(F.col(label) == v, F.lit(int((1 << 30) * min(1.0, (1.2 * each + 20) / n))))
                         for v, n in counts.items()])
    found = rows.where(spread <= limit).select(F.col(label).alias("label"), spread.alias("place"), *columns).collect()
    out, taken = [], dict.fromkeys(counts, 0)
    for r in sorted(found, key=lambda r: r["place"]):
        taken[r["label"]] += 1
        if taken[r["label"]] <= each:
            out.append(r)
    return out
